"""Licence detection by hashing normalised text, based on the SPDX matching guidelines.

Normalisation lowercases the text, removes punctuation, whitespace and copyright lines, and standardises spelling
variants. Any other difference, such as an added "not", changes the digest, so matches are always exact.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from airshed.llm.known_licences import build_licence_variants
from airshed.llm.words import text_or_empty
from airshed.operators.frames import join_group_aggregates, with_column_evaluated_once
from airshed.workspace import materialize

# Maps word prefixes with variant spellings to their canonical spelling.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicence": "sublicense",
    "unauthoris": "unauthoriz",
    "utilis": "utiliz",
    "whilst": "while",
}
_ANY_SPELLING = f"[^a-z](?:{'|'.join(_SPELLINGS)})"
# Require a copyright symbol or a year, to avoid matching wrapped terms that start with "copyright ..." or "(c) ...".
_COPYRIGHT_LINE = r"\n[^\p{L}\p{N}\n(©]*+(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4})[^\n]*"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]+"


def scan_licences(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document against a `catalogue` (`licence_id`, `text`) of known licence texts.

    Returns one row per input row: `doc_id`, the SHA-256 `digest` of the full normalised text, the `licence_id` that
    matches the full text, if any, and `notices`, the sorted ids of licences that match a whole line or paragraph.

    Null or empty text, or text with only copyright lines, hashes as the empty string and never matches. Long texts are
    not truncated. Document ids do not affect the result, and duplicate rows get the same result. If catalogue rows
    normalise to the same text, the smallest id is used; those with a null id are ignored. Empty input yields no rows,
    and other columns are ignored.
    """
    variants = catalogue.select(
        "licence_id",
        _remove_line_breaks(_normalise_lines(col("text"))).alias("wording"),
    )
    licence_lookup = variants.filter("wording != ''").groupBy(
        _digest(col("wording")).alias("digest")
    )
    licence_lookup = materialize(
        licence_lookup.agg(F.min("licence_id").alias("licence_id"))
    )

    lines = col("lines")
    paragraphs = transform(split(lines, "\n\n"), _remove_line_breaks)
    passages = array_remove(concat(split(lines, "\n"), paragraphs), "")
    digests = materialize(
        with_column_evaluated_once(
            documents.select("doc_id", "text"), "lines", _normalise_lines(col("text"))
        ).select(
            "doc_id",
            xxhash64(lines).alias("layout"),
            _digest(_remove_line_breaks(lines)).alias("digest"),
            transform(passages, _digest).alias("passages"),
        )
    )
    notices = (
        digests.select("digest", "layout", explode("passages").alias("passage"))
        .join(licence_lookup.withColumnRenamed("digest", "passage"), "passage")
        .groupBy("digest", "layout")
        .agg(sort_array(collect_set("licence_id")).alias("notices"))
    )
    matched = join_group_aggregates(
        digests.join(licence_lookup, "digest", "left"),
        notices,
        ["digest", "layout"],
        "left",
    )
    output_exprs = (
        "lower(hex(digest)) AS digest",
        "licence_id",
        "coalesce(notices, array()) AS notices",
    )
    return matched.selectExpr("doc_id", *output_exprs)


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue from the licence variants in `airshed.llm.known_licences`."""
    entries = json.dumps(
        [
            {"licence_id": licence_id, "text": text}
            for licence_id, text in build_licence_variants()
        ]
    )
    rows = from_json(lit(entries), "array<struct<licence_id string, text string>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from files named `<licence id>` or `<licence id>.txt`, such as the SPDX licence list texts."""
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        licence_id.alias("licence_id"), col("value").alias("text")
    )


def _normalise_lines(text: Column) -> Column:
    """Normalise text for licence matching, preserving newlines."""

    def normalise_spelling(lowercased: Column) -> Column:
        replaced = lowercased
        for variant, canonical in _SPELLINGS.items():
            replaced = replace(replaced, lit(variant), lit(canonical))
        return when(lowercased.rlike(_ANY_SPELLING), replaced).otherwise(lowercased)

    lowercased = regexp_replace(
        concat(lit("\n"), lower(text_or_empty(text))), _COPYRIGHT_LINE, "\n"
    )
    normalised = transform(
        array(replace(lowercased, lit("&"), lit(" and "))), normalise_spelling
    )[0]
    return regexp_replace(normalised, _NON_ALPHANUMERIC, "")


def _remove_line_breaks(lines: Column) -> Column:
    return array_join(split(lines, "\n"), "")


def _digest(wording: Column) -> Column:
    return unhex(sha2(wording, 256))
