"""Tests for HTML main content extraction. All pages, hosts and reader comments are synthetic."""

import time
from itertools import product

import pytest

from airshed.llm.html_blocks import parse_blocks
from airshed.llm.html_extraction import extract_main_text, select_content_paths
from airshed.operators.frames import create_small_df
from tests.compare import collect_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "page_id bigint, url string, html string"
BODY = (
    "The river rose through the night and by morning it had reached the old mill. " * 3
    + "Then it fell."
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a></ul>"
STORY = f"<h1>Flood</h1><p>{BODY}</p>"

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>T</title><script>var a="</p><article>";</script><style>p{{}}</style>
        </head><header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Flood</h1>By A.</header>
        <div class=ad>Buy</div><div><p>{BODY}</div><form>Join <button>now</button></form><footer>Share</footer>
        </article><section id="comments"><article><p>{BODY * 3}</article></section></main><aside>{BODY}</aside>""",
    "classes": f"""<div class="page has-sidebar"><div class="cookieNotice">{BODY}</div><div class="post tag-ads">{STORY}
        <p hidden>x<p style="display: none">y</div><div class="left-sidebar">{BODY * 2}</div></div>""",
    "table": f"<TABLE><TR><TD>{MENU}<TD>{STORY}<TD>Open daily</TABLE><div>All ours</div>",
    "nameless": f"<div><div>{MENU}</div><div>{STORY}</div><div>Printed on Monday</div></div>",
    "headline apart": f"<div class=post><div class=post-header><h1>Flood</h1></div><div class=text>{BODY}</div></div>",
    "headline above": f"<div>Est. 1900</div><div class=a><h1>Flood</h1><div class=b><p>{BODY}</div></div>",
    "bare": f"{MENU}<!-- <p>old</p> -->{STORY}",
    "wrapped in a form": f"<form>Search<article>{STORY}</article></form>",
    "unclosed": f"</div></p><article data-x='a>b'><h1><b>Flood<br><p><i>{BODY}<script>lost(",
}


def extract_text_rows(spark, rows, **options):
    return collect_rows(
        extract_main_text(create_small_df(spark, rows, SCHEMA), **options),
        "page_id",
        "text",
    )


def threaded_page(page_id, article, comments):
    return f"<div class='wrap p{page_id}'><div class=main><p>{article}</div><div class=talk><p>{comments}</div></div>"


def test_extracts_article_from_common_layouts_on_same_host(spark):
    rows = [
        (page_id, "https://one.example/", html)
        for page_id, html in enumerate([*LAYOUTS.values()] * 2)
    ]
    assert [text for _, text in extract_text_rows(spark, rows)] == [
        f"Flood\n{BODY}"
    ] * len(rows)


def test_text_is_decoded_and_joined_by_block(spark):
    html = """<article><h2> Fish &amp;\n chips </h2><p>un<b>bro</b>ken &lt;p&gt; &#x1F600; &amp;amp; 1 < 2</p>
        <p><a href=x>All a link</a><ul><li>one<li><a href=y>one</a></ul><h3 id=ads>Ads</h3>
        <pre><i class=comment># Hm</i></pre>tail<div><a href=z>Next</a></div></article>"""
    (row,) = collect_rows(
        extract_main_text(create_small_df(spark, [(1, "u", html)], SCHEMA))
    )
    text = "Fish & chips\nunbroken <p> 😀 &amp; 1 < 2\nAll a link\none\none\nAds\n# Hm\ntail"
    assert row == (1, "u", text, len(text), "/article[1]")


def test_host_content_path_selects_article_over_longer_comments(spark):
    comment_heavy_page = threaded_page(9, "A short story.", BODY)
    rows = [
        (n, f"https://WWW.news.example:80/{n}", threaded_page(n, BODY, "Nice"))
        for n in range(3)
    ]
    rows += [
        (n, url, comment_heavy_page)
        for n, url in enumerate(
            ["http://me@news.example?x", "//other.example/", None], 3
        )
    ]
    assert [text for _, text in extract_text_rows(spark, rows)] == [BODY] * 3 + [
        "A short story.",
        BODY,
        BODY,
    ]

    paths_df = select_content_paths(create_small_df(spark, rows, SCHEMA))
    assert collect_rows(paths_df) == [
        ("news.example", "/div.wrap/div.main", 3 / (4 + 2))
    ]
    assert extract_text_rows(spark, rows[3:4], host_paths=paths_df) == [
        (3, "A short story.")
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_selects_content_path_for_each_host_template(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("airshed.operators.frames.BROADCAST_BYTES", broadcast_bytes)
    templates = ["x" + "".join(letters) for letters in product("abcdefg", repeat=2)]
    pages = list(
        product(templates, [(BODY, "Nice"), (BODY, "Fine"), ("A short story.", BODY)])
    )
    rows = [
        (n, "//h", f"<div class={name}>{threaded_page(n, *texts)}</div>")
        for n, (name, texts) in enumerate(pages)
    ]
    assert [text for _, text in extract_text_rows(spark, rows)] == [
        article for _, (article, _) in pages
    ]
    assert select_content_paths(create_small_df(spark, rows, SCHEMA)).count() == 49


def test_uses_highest_confidence_matching_path_regardless_of_page_id(spark):
    article, comments = (f"/div[{index}]" for index in (1, 2))
    path_rows = [
        ("a", article, 0.6),
        ("a", comments, 0.7),
        ("b", article, 0.6),
        ("b", comments, 0.6),
        ("b", "/td[1]", 0.9),
    ]
    paths_df = create_small_df(
        spark, path_rows, "host string, path string, confidence double"
    )
    rows = [(None, f"//{host}", f"<div>Short</div><div>{BODY}</div>") for host in "abb"]
    result = extract_main_text(create_small_df(spark, rows, SCHEMA), paths_df)
    assert collect_rows(result, "url", "text") == [
        ("//a", BODY),
        ("//b", "Short"),
        ("//b", "Short"),
    ]


@pytest.mark.parametrize(
    "part",
    [
        "<div class=text>{}</div>",
        "<div class=row><div id=text><div>{}</div></div></div>",
    ],
)
def test_extracts_full_article_split_across_containers(spark, part):
    texts = [f"{prefix} {BODY}" for prefix in ("One.", "Two.", "Three.")]
    first, second, third = map(part.format, texts)
    split_post = f"{first}<div class=ad>Buy</div>{second}<div class=box>Offer</div><a href=x>Top</a><h2>Later</h2>{third}"
    posts = [part.format(BODY)] * 3 + [split_post]
    rows = [
        (n, "//h", f"<div class=post>{post}</div><div class=text>Ours</div>")
        for n, post in enumerate(posts)
    ]
    assert [text for _, text in extract_text_rows(spark, rows)] == [BODY] * 3 + [
        "\n".join([*texts[:2], "Later", texts[2]])
    ]


def test_deeply_nested_containers_are_not_merged(spark):
    page = f"<div>Open daily</div><div>{STORY}<div><div>A caption</div></div><p>The end</div><div class=talk>Nice</div>"
    rows = [
        (depth, f"//h{depth}", "<div>" * depth + page)
        for depth in (30, 31, 32, 40, 40, 5000)
    ]
    result = collect_rows(
        extract_main_text(create_small_df(spark, rows, SCHEMA)), "text", "path"
    )
    assert [text for text, _ in result] == [f"Flood\n{BODY}\nA caption\nThe end"] * len(
        rows
    )
    assert max(len(path) for _, path in result) < 300


def test_handles_null_empty_duplicate_and_large_pages(spark):
    large_page = "<article>" + "<p>line" * 100_000 + "<p>last"
    rows = [
        (1, "", None),
        (2, "::", ""),
        (3, None, f"<footer>{BODY}"),
        (4, "//h", large_page),
    ]
    rows += [(None, "//other", "plain")] * 2
    result = extract_main_text(
        with_clashing_columns(create_small_df(spark, rows, SCHEMA))
    )
    assert collect_rows(result, "page_id", "text", "path") == [
        *((page_id, "", None) for page_id in (1, 2, 3)),
        (4, "line\n" * 100_000 + "last", "/article[1]"),
        *[(None, "plain", "/")] * 2,
    ]
    assert extract_text_rows(spark, []) == []


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x</i>",
        "<a b='",
        '<a b="c" ',
        "<!--",
        "<script",
        "<",
        "&#" + "9" * 5000,
    ],
    ids=range(8),
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_blocks(piece * (300_000 // len(piece)))
    assert time.process_time() - start_time < 10
