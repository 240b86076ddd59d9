"""Spelling variants and typing errors in label columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def label_key(value: Column) -> Column:
    """What all spellings of a label share: its text in lower case without white space."""
    return F.lower(F.regexp_replace(value, F.lit("[ \t\r\n\u00a0]"), F.lit("")))


def preferred_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every value to replace: ``column_name, value, preferred_value, rows``.

    Values with one ``label_key`` are spellings of one label. The spelling on the most rows is preferred,
    the smallest by code point among equals. NULL and blank values are no labels. All columns are counted
    in one pass.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = df.select(F.inline(values)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("_key", label_key(F.col("value"))).filter("_key <> ''")
    best = F.min(F.struct((-F.col("rows")).alias("_rows"), "value")).alias("_best")
    labels = counts.groupBy("column_name", "_key").agg(best, F.count(F.lit(1)).alias("_spellings")).filter("_spellings > 1")
    found = counts.join(labels, ["column_name", "_key"]).select("column_name", "value", F.col("_best.value").alias("preferred_value"), "rows")
    return found.filter("value <> preferred_value")


def with_preferred_spellings(df: DataFrame, replacements: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the replacements of ``preferred_spellings`` applied to all ``columns`` and everything else
    as it was. Only replaced spellings are joined; few as they usually are, they are broadcast and the
    table is read once without a shuffle."""
    out = df
    for i, name in enumerate(columns):
        found = replacements.filter(F.col("column_name") == name).select(F.col("value").alias(f"_value{i}"), F.col("preferred_value").alias(f"_preferred{i}"))
        out = out.join(found, F.col(name) == F.col(f"_value{i}"), "left")
    fixed = {name: F.coalesce(F.col(f"_preferred{i}"), F.col(name)) for i, name in enumerate(columns)}
    return out.select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in df.columns])


def names_with_typing_errors(names: DataFrame) -> DataFrame:
    """Pairs of ``names`` (``name, rows``; distinct names) that differ by one or two edits: ``name,
    likely_name, edits, name_rows, likely_rows``. The name on more rows is the likely one, the smaller by code
    point among equals.

    Two edits leave at least one third of a name untouched, moved by at most two places. So each name
    is filed under its thirds, and looked up by all pieces of its text that could be a third of a name up to two
    characters shorter: 45 look-ups whatever its length. Only pairs that meet are measured, and no pair is missed.
    """
    sized = names.select("name", "rows", F.length("name").alias("size"))
    parts = MOST_EDITS + 1
    start = F.floor(F.col("part") * F.col("size") / parts)
    length = F.floor((F.col("part") + 1) * F.col("size") / parts) - start

    def numbers(first: int, last: int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    filed = sized.select("name", "rows", "size", numbers(0, parts - 1).alias("part"))
    filed = filed.select("name", "rows", "size", "part", F.substring("name", start + 1, length).alias("piece"))
    asked = sized.select(F.col("name").alias("other"), F.col("rows").alias("other_rows"), F.col("size").alias("other_size"))
    asked = asked.withColumn("shorter", numbers(0, MOST_EDITS)).withColumn("part", numbers(0, parts - 1))
    asked = asked.withColumn("moved", numbers(-MOST_EDITS, MOST_EDITS)).withColumn("size", F.col("other_size") - F.col("shorter"))
    asked = asked.withColumn("at", start + F.col("moved"))
    asked = asked.filter((F.col("at") >= 0) & (F.col("at") + length <= F.col("other_size")))
    asked = asked.select("other", "other_rows", "other_size", "size", "part", F.substring("other", F.col("at") + 1, length).alias("piece")).distinct()

    once = (F.col("size") < F.col("other_size")) | (F.col("name") < F.col("other"))
    met = filed.join(asked, ["size", "part", "piece"]).filter(once)
    met = met.withColumn("edits", F.levenshtein("name", "other", MOST_EDITS)).filter("edits > 0")
    likely = (F.col("rows") > F.col("other_rows")) | ((F.col("rows") == F.col("other_rows")) & (F.col("name") < F.col("other")))
    return met.select(
        F.when(likely, F.col("other")).otherwise(F.col("name")).alias("name"),
        F.when(likely, F.col("name")).otherwise(F.col("other")).alias("likely_name"),
        F.col("edits").cast("int").alias("edits"),
        F.least("rows", "other_rows").alias("name_rows"),
        F.greatest("rows", "other_rows").alias("likely_rows"),
    ).distinct()
