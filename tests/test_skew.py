"""Operators written to avoid gathering a hot key in one task give the same answers as the
plain formulations on a table where one key holds a third of the rows."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from qualitas.operators import clusters, profiling, reports
from qualitas.plans import jobs

N = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up customer rows: every third row shares one country, one activity date and one
    # e-mail address; the rest spread over other values, with some NULLs.
    ids = spark.range(N).withColumnRenamed("id", "record_id")
    hot = (F.col("record_id") % 3) == 0
    return ids.select(
        "record_id",
        F.when(F.col("record_id") % 97 == 1, None).otherwise(F.col("record_id") % 1000).alias("customer_id"),
        F.concat(F.lit("name "), F.col("record_id").cast("string")).alias("name"),
        F.when(hot, F.lit("team@example.org"))
        .when(F.col("record_id") % 11 == 1, None)
        .otherwise(F.concat(F.lit("u"), (F.col("record_id") % 700).cast("string"), F.lit("@example.org")))
        .alias("email"),
        F.when(F.col("record_id") % 13 == 2, None).otherwise(F.lit("555")).alias("phone_number"),
        F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("record_id") % 400).cast("int")).alias("signup_date"),
        F.when(hot, F.lit("UK")).when(F.col("record_id") % 17 == 1, None).otherwise(
            F.element_at(F.array(*[F.lit(c) for c in ("USA", "Canada", "Germany", "India")]), (F.col("record_id") % 4 + 1).cast("int"))
        ).alias("country"),
        F.when(hot, F.lit(dt.date(2025, 5, 5))).when(F.col("record_id") % 19 == 1, None).otherwise(
            F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("record_id") % 500).cast("int"))
        ).alias("last_active"),
    ).cache()


def test_recency_rank_equals_window_rank(skewed):
    w = Window.partitionBy("country").orderBy(F.col("last_active").desc_nulls_last())
    plain = {r.record_id: r.rk for r in skewed.select("record_id", F.rank().over(w).alias("rk")).collect()}
    got = {r.record_id: r.rank_recent for r in reports.recency_rank(skewed).collect()}
    assert got == plain


def test_duplicates_and_checks_under_a_hot_address(skewed):
    rows = skewed.collect()
    freq = collections.Counter(r.email for r in rows if r.email is not None)
    dups = {r.email: r.freq for r in profiling.duplicates(skewed, "email").collect()}
    assert dups == {e: n for e, n in freq.items() if n > 1}
    assert dups["team@example.org"] == N // 3
    counts = {r.check_name: r.failed_rows for r in jobs.customer_check_counts(skewed).collect()}
    assert counts["duplicate_email"] == len(dups)
    assert counts["missing_email"] == sum(r.email is None for r in rows)
    assert counts["missing_phone"] == sum(r.phone_number is None for r in rows)


def test_clusters_with_a_giant_component(spark, skewed):
    email = F.lower(F.trim("email"))
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in clusters.connected_rows(
        spark, skewed, "record_id", {"id": F.col("customer_id"), "email": F.when(email != "", email)}
    ).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for r in skewed.collect():
        find(r.record_id)
        for key in ([("id", r.customer_id)] if r.customer_id is not None else []) + (
            [("email", r.email.strip(" ").lower())] if r.email and r.email.strip(" ") else []
        ):
            if key in seen:
                a, b = find(seen[key]), find(r.record_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                seen[key] = r.record_id
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}
    assert got == want
    assert max(size for _, size in got.values()) >= N // 3
