"""Duplicate-customer clusters against a plain union-find, and the approximate estimates
against exact answers."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from qualitas.operators.clusters import connected_rows
from qualitas.plans import customer_queries as cq
from qualitas.plans import workforce_queries as wq


def union_find_clusters(rows):
    """rows: (record_id, customer_id, email). Returns {record_id: (cluster_id, size)} for
    clusters of two or more rows."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for rid, cid, email in rows:
        keys = []
        if cid is not None:
            keys.append(("id", cid))
        if email is not None and email.strip(" ").lower() != "":
            keys.append(("email", email.strip(" ").lower()))
        for k in keys:
            if k in first:
                union(first[k], rid)
            else:
                first[k] = rid
    groups = collections.defaultdict(list)
    for rid in parent:
        groups[find(rid)].append(rid)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_clusters_follow_links_transitively(spark):
    # Made-up customer rows: a chain 1-2 (id), 2-3 (email, case and spaces), 3-4 (id);
    # 5 alone; 6-7 share an e-mail; blank and NULL e-mails link nothing.
    rows = [
        (1, 10, "a@x.io"),
        (2, 10, " B@x.io "),
        (3, 30, "b@x.io"),
        (4, 30, None),
        (5, 50, ""),
        (6, None, "team@x.io"),
        (7, None, "TEAM@x.io"),
        (8, None, " "),
        (9, None, None),
    ]
    df = spark.createDataFrame(rows, "record_id bigint, customer_id bigint, email string")
    email = F.lower(F.trim("email"))
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in connected_rows(
        spark, df, "record_id", {"id": F.col("customer_id"), "email": F.when(email != "", email)}
    ).collect()}
    assert got == union_find_clusters(rows)
    assert got[4] == (1, 4) and got[7] == (6, 2) and 5 not in got


def test_clusters_over_dirty_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = pq.read_table(f"{data_dir}/customer_accounts.parquet", columns=["record_id", "customer_id", "email"]).to_pylist()
    want = union_find_clusters([(r["record_id"], r["customer_id"], r["email"]) for r in table])
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in cq.customer_duplicate_clusters(spark, data_dir).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    df = spark.read.parquet(f"{data_dir}/customer_accounts.parquet")
    exact = {r.country: r.n for r in df.groupBy("country").agg(F.count_distinct("email").alias("n")).collect()}
    got = {r.country: r.distinct_emails for r in cq.approx_distinct_emails(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_pay_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = pq.read_table(f"{data_dir}/workforce_records.parquet", columns=["grade", "payscale_max"]).to_pylist()
    groups = collections.defaultdict(list)
    for r in table:
        v = r["payscale_max"]
        if v is not None and not math.isnan(v):
            groups[r["grade"]].append(v)
    got = {r.grade: (r.p50, r.p90) for r in wq.pay_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for grade, values in groups.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, est in zip((0.5, 0.9), got[grade]):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert est in allowed, (grade, q, est)


def test_no_shared_keys_give_no_clusters(spark):
    # Made-up rows whose ids and e-mails are all distinct or missing.
    df = spark.createDataFrame([(1, 1, "a@x.io"), (2, 2, None), (3, None, "c@x.io")], "record_id bigint, customer_id bigint, email string")
    out = connected_rows(spark, df, "record_id", {"id": F.col("customer_id"), "email": F.col("email")})
    assert out.count() == 0
