"""Running suites of row rules.

All rules of a suite are evaluated in one scan of the input:

* ``rule_counts`` - one aggregate with a ``count_if`` per rule, unpivoted to one row per rule
  (zeros included), optionally per group keys. Partial aggregation runs map-side, so hot keys
  never gather in one task.
* ``failure_pairs`` - the failure store: one ``(check_name, id)`` row per failed rule per row,
  from a single projection and ``explode`` (no union of per-rule scans).
* ``failed_rules`` - the sorted array of rule names a row fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import timestamp_literal
from .rules import Rule


def _check_names(rules: Sequence[Rule]) -> list[str]:
    names = [r.name for r in rules]
    if len(set(names)) != len(names):
        raise ValueError(f"rule names must be unique: {names}")
    return names


def rule_counts(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str | Column] = (),
    with_total: bool = False,
) -> DataFrame:
    """One row per rule (per group when ``by`` is given): ``check_name, failed_rows``.

    Every rule gets a row, including rules with no failures. ``with_total`` adds
    ``total_rows``, the row count of the group, from the same aggregate.
    """
    names = _check_names(rules)
    aggs = [F.count_if(r.fails()).alias(f"_r{i}") for i, r in enumerate(rules)]
    if with_total:
        aggs.append(F.count(F.lit(1)).alias("total_rows"))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    key_cols = [c for c in grouped.columns if not c.startswith("_r")]
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_r{i}").alias("failed_rows")) for i, n in enumerate(names)])
    out = grouped.select(*key_cols, F.inline(pairs))
    ordered = [c for c in key_cols if c != "total_rows"] + ["check_name", "failed_rows"] + (["total_rows"] if with_total else [])
    return out.select(*ordered)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Ascending array of the names of the rules a row fails (empty when none)."""
    names = _check_names(rules)
    flagged = F.array(*[F.when(r.fails(), F.lit(n)) for r, n in zip(rules, names)])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def failure_pairs(df: DataFrame, rules: Sequence[Rule], id_col: str) -> DataFrame:
    """The failure store: one ``(check_name, id_col)`` row per failed rule per input row."""
    names = _check_names(rules)
    flagged = F.array_compact(F.array(*[F.when(r.fails(), F.lit(n)) for r, n in zip(rules, names)]))
    return df.select(F.explode(flagged).alias("check_name"), F.col(id_col))


def pair_counts(pairs: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Failures per rule from a failure store; rules without failures get no row."""
    return (
        pairs.groupBy("check_name")
        .agg(F.count(F.lit(1)).alias("failed_rows"))
        .withColumn("check_timestamp", timestamp_literal(run_ts))
    )


def pair_counts_all(pairs: DataFrame, rules: Sequence[Rule], run_ts: datetime | str) -> DataFrame:
    """Failures per rule from a failure store, with a zero row for clean rules."""
    names = _check_names(rules)
    counts = pairs.agg(*[F.count_if(F.col("check_name") == n).alias(f"_r{i}") for i, n in enumerate(names)])
    pairs_col = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_r{i}").alias("failed_rows")) for i, n in enumerate(names)])
    return counts.select(F.inline(pairs_col)).withColumn("check_timestamp", timestamp_literal(run_ts))


def count_rule(df: DataFrame, rule: Rule) -> DataFrame:
    """One row ``check_name, failed_rows`` for a single rule."""
    return rule_counts(df, [rule])


def record_failed_rules(df: DataFrame, rules: Sequence[Rule], id_col: str) -> DataFrame:
    """One row per distinct ``id_col`` failing at least one rule, with its failed rule names.

    Rows that share an id are copies, so one row per id stands for all of them. The rules a row
    fails are one integer with a bit per rule (at most 63), which a hash aggregate can hold; the
    names are put back afterwards.
    """
    ordered = sorted(zip(_check_names(rules), rules, strict=True), key=lambda pair: pair[0])
    if len(ordered) > 63:
        raise ValueError("at most 63 rules can be listed per record")
    bits = sum((F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, rule) in enumerate(ordered)), F.lit(0).cast("long"))
    flagged = df.select(F.col(id_col), bits.alias("_bits")).filter("_bits <> 0").groupBy(id_col).agg(F.max("_bits").alias("_bits"))
    names = [F.when(F.col("_bits").bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, (name, _) in enumerate(ordered)]
    return flagged.select(id_col, F.array_compact(F.array(*names)).alias("failed_rules"))


def quarantine_columns(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``failed_rules`` (blocking rules failed) and ``accepted`` to every row."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn("accepted", F.size("failed_rules") == 0)
