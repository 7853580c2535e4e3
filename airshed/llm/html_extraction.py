"""Main-text extraction for web pages, using a majority vote across each host's pages.

On a single page, a long comment thread or a standard legal notice can outscore the article. Pages from the same host
share templates, though, so the container with the most text on most pages also locates the article on the rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    sha2,
    unhex,
)

from airshed.llm.html_blocks import Block, Container, parse_blocks
from airshed.operators.frames import broadcast_if_small
from airshed.workspace import materialize

# Text weight decays by this factor per nesting level, so a container outscores its best child only if it holds well
# over a third more text. An `article` element is trusted: its text is scored without decay and gets a bonus. A
# headline's container also gets the bonus, which is just enough to outscore a child that holds the article body.
_DECAY = 0.7
_ARTICLE_BONUS = 1.5
_MIN_VOTES = 2
# Captures the host of a URL, skipping the scheme, user info and any `www.` prefix.
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract each page's article, without menus, headers, footers, sidebars, notices, ads, forms, scripts or comments.

    Each page uses the highest-confidence content path of its host (see `select_content_paths`) under which it has
    text, falling back to its own top-scoring container. Pass `host_paths` to reuse the paths from an earlier crawl.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order.

    Paths only index unnamed containers, so one path can match several containers. The text of all matches is
    extracted, along with any text directly between them, such as subheadings.

    Returns one row per input row: `page_id`, `url`, `text`, its length `n_chars`, and its source `path`. Null or empty
    HTML, or a page with only boilerplate, yields empty text and a null path. Long pages are not truncated. Pages whose
    URL is null or has no host are scored independently. Ids do not affect the result; duplicate rows each vote and get
    the same result. Ties between containers go to the first. Empty input yields no rows, and other columns are ignored.
    """

    @arrow_udf("text string, path string")
    def extract(htmls: pa.Array, override_paths: pa.Array) -> pa.Array:
        results = [
            _extract_page_text(html.as_py() or "", path.as_py())
            for html, path in zip(htmls, override_paths)
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))

    page_paths = _extract_page_paths(pages)
    if host_paths is None:
        page_paths = materialize(page_paths)
        host_paths = _tally_path_votes(page_paths, _MIN_VOTES)
    overrides = broadcast_if_small(
        _find_path_overrides(page_paths, host_paths), octet_length("path") + 96
    )
    joined = pages.select("page_id", "url", "html", _page_key().alias("page")).join(
        overrides, "page", "left"
    )
    extracted = joined.select("page_id", "url", extract("html", "path").alias("main"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "main.text",
        "bigint(length(main.text)) AS n_chars",
        "main.path",
    )


def select_content_paths(pages: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    """Return one row per `host` and selected content `path`, with a `confidence` score for ranking.

    Each page votes for its top-scoring container. A path is selected if it gets at least `min_votes` and a majority of
    the pages that have text under it. A host can have any number of paths. On equal confidence, the path that sorts
    first takes precedence.
    """
    return _tally_path_votes(_extract_page_paths(pages), min_votes)


def _tally_path_votes(page_paths: DataFrame, min_votes: int) -> DataFrame:
    return (
        _explode_candidate_paths(page_paths)
        .groupBy("host", "path")
        .agg(count("*").alias("pages"), expr("count_if(place = 0) AS votes"))
        .filter((col("votes") >= min_votes) & expr("2 * votes > pages"))
        .selectExpr("host", "path", "votes / (pages + 2) AS confidence")
    )


def _find_path_overrides(page_paths: DataFrame, host_paths: DataFrame) -> DataFrame:
    """Return the highest-confidence host `path` per `page`, only where it differs from the page's top-scoring path."""
    row_bytes = octet_length("host") + octet_length("path") + 64
    content_paths = broadcast_if_small(
        host_paths.select("host", "path", "confidence"), row_bytes
    )
    return (
        _explode_candidate_paths(page_paths)
        .join(content_paths, ["host", "path"])
        .groupBy("page")
        .agg(expr("min(struct(-confidence AS doubt, path, place)) AS surest"))
        .filter("surest.place > 0")
        .select("page", "surest.path")
    )


def _explode_candidate_paths(page_paths: DataFrame) -> DataFrame:
    return page_paths.select("host", "page", posexplode("paths").alias("place", "path"))


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST, 1), lit(""))


def _page_key() -> Column:
    """Hash the host and HTML into a join key, since ids may be null or duplicated. Null if either part is null."""
    return unhex(sha2(concat(_extract_host(), lit("/"), "html"), 256))


def _extract_page_paths(pages: DataFrame) -> DataFrame:
    """Return each `page` with its `host` and the `paths` that contain text, in descending order of score."""

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [
                list(_rank_paths(parse_blocks(html.as_py() or "")))
                for html in batch["html"]
            ]
            paths = pa.array(paths, pa.list_(pa.string()))
            yield pa.record_batch(
                {"host": batch["host"], "page": batch["page"], "paths": paths}
            )

    keyed = pages.select(
        _extract_host().alias("host"), _page_key().alias("page"), "html"
    ).filter("host IS NOT NULL")
    return keyed.mapInArrow(
        rank_batches, "host string, page binary, paths array<string>"
    )


def _rank_paths(blocks: Sequence[Block]) -> list[str]:
    """Return the paths that contain text, in descending order of their best container's score."""
    total_weights = Counter()
    bonuses = {
        block.container: _ARTICLE_BONUS
        for block in blocks
        if block.is_headline and block.container.parent
    }
    for block in blocks:
        total_weights[block.container] += block.weight
    containers = _with_ancestors(+total_weights)
    decayed_weights = total_weights.copy()
    for container in sorted(containers, key=lambda container: -container.depth):
        total_weights[container.parent] += total_weights[container]
        decayed_weights[container.parent] += _DECAY * decayed_weights[container]

    def score(container: Container) -> float:
        if container.tag == "article":
            return _ARTICLE_BONUS * total_weights[container]
        return bonuses.get(container, 1) * decayed_weights[container]

    return list(
        dict.fromkeys(
            container.path for container in sorted(containers, key=score, reverse=True)
        )
    )


def _with_ancestors(containers: Iterable[Container]) -> list[Container]:
    """Return each container followed by its ancestors, without duplicates."""
    seen = {}
    for container in containers:
        while container and container not in seen:
            seen[container] = None
            container = container.parent
    return list(seen)


def _extract_page_text(html: str, override_path: str | None) -> tuple[str, str | None]:
    blocks = parse_blocks(html)
    path = override_path or next(iter(_rank_paths(blocks)), None)
    if path is None:
        return "", None
    selected = set()
    for container in sorted(
        _with_ancestors(block.container for block in blocks),
        key=lambda node: node.depth,
    ):
        if container.path == path or container.parent in selected:
            selected.add(container)
    ancestor_paths = {
        container.path
        for container in _with_ancestors(selected)
        if container not in selected
    }
    # Keep bare links within an article. Treat those at its edges, or between or outside containers, as navigation.
    text_indices = [
        i
        for i, block in enumerate(blocks)
        if block.container in selected and not block.is_bare_link
    ]

    def is_content(block: Block) -> bool:
        is_outer_block = path == "/" or block.container.path in ancestor_paths
        return not block.is_bare_link if is_outer_block else block.container in selected

    return (
        "\n".join(
            block.text
            for block in blocks[text_indices[0] : text_indices[-1] + 1]
            if is_content(block)
        ),
        path,
    )
