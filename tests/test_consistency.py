"""Naming, pay bands, reporting months and column types against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualitas.operators import contracts, labels, months, ranks
from qualitas.plans import consistency_queries as queries


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _pairs(counts: dict[str, int]) -> set[tuple]:
    found = set()
    for a, b in itertools.combinations(sorted(counts), 2):
        if abs(len(a) - len(b)) <= 2 and (edits := _edits(a, b)) <= 2:
            likely, other = (a, b) if counts[a] >= counts[b] else (b, a)
            found.add((other, likely, edits, counts[other], counts[likely]))
    return found


def test_typing_errors_are_found_wherever_they_are(spark):
    rng = np.random.default_rng(4)
    letters = list("abé –語")
    names = {"environment agency": 7, "a" * 3000: 2, "a" * 2998 + "bb": 1}  # made-up names, few letters so that many are close
    for _ in range(60):
        name = list(rng.choice(letters, int(rng.integers(10, 16))))
        names["".join(name)] = int(rng.integers(1, 4))
        for _ in range(int(rng.integers(0, 4))):
            place = int(rng.integers(0, len(name)))
            match rng.integers(0, 3):
                case 0:
                    name.insert(place, str(rng.choice(letters)))
                case 1:
                    name[place] = str(rng.choice(letters))
                case _:
                    name.pop(place)
            names["".join(name)] = int(rng.integers(1, 4))
    found = labels.names_with_typing_errors(spark.createDataFrame(list(names.items()), "name string, rows long")).collect()
    assert len(found) == len(set(found))
    want = {p for p in _pairs({n: c for n, c in names.items() if len(n) < 100})} | {("a" * 2998 + "bb", "a" * 3000, 2, 1, 2)}
    assert set(map(tuple, found)) == want and len(want) > 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_misspelt_organisations_of_the_table(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/workforce_records.parquet").groupBy(F.lower(F.trim("organisation"))).count().collect()
    counts = {n: c for n, c in rows if n and len(n) >= 10 and not re.fullmatch("[0-9]+", n)}
    found = queries.misspelt_organisations(spark, f"{data_root}/{folder}").collect()
    assert set(map(tuple, found)) == _pairs(counts) and len(found) == len(_pairs(counts)) > 0


def test_repaired_labels_need_no_repair(spark, data_root, scratch_dir):
    records = spark.read.parquet(f"{data_root}/odd/workforce_records.parquet")
    assert queries.repair_labels(spark, records, scratch_dir).count() > 0
    repaired = spark.read.parquet(f"{scratch_dir}/workforce_records")
    others = [c for c in records.columns if c not in queries.LABEL_COLUMNS]
    assert repaired.columns == records.columns
    assert repaired.select(others).exceptAll(records.select(others)).count() == 0 == records.select(others).exceptAll(repaired.select(others)).count()
    assert queries.repair_labels(spark, repaired, scratch_dir).count() == 0


def test_most_frequent_spelling_wins_then_the_smallest(spark):
    # Made-up labels: three spellings of one, a tie, blanks and a no-break space.
    values = ["HM Treasury"] * 3 + ["hm treasury", "HM\tTreasury ", "b a", "Ba", " ", None, "", "x y", "xy", "xy"]
    found = labels.preferred_spellings(spark.createDataFrame([(v,) for v in values], "a string"), ["a"]).collect()
    assert {(r.value, r.preferred_value, r.rows) for r in found} == {
        ("hm treasury", "HM Treasury", 1), ("HM\tTreasury ", "HM Treasury", 1), ("b a", "Ba", 1), ("x y", "xy", 1),
    }


def test_values_at_shares_equal_sorted_ranks(spark):
    rng = np.random.default_rng(2)
    groups = {k: np.round(rng.normal(size=n) * 10.0 ** rng.integers(-3, 9, n), 2).tolist() for k, n in {"a": 1, "b": 2, "c": 3, "d": 500, "e": 41}.items()}
    groups["f"] = [5.0] * 100 + [-1e300, 1e300, -0.0, 0.0]
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]]
    shares = [(1, 4), (1, 2), (3, 4), (1, 1)]
    found = ranks.values_at_shares(spark.createDataFrame(rows, "k string, v double"), "k", "v", shares).collect()
    assert {r.k: r.at_shares for r in found} == {k: [sorted(v)[-(-len(v) * a // b) - 1] for a, b in shares] for k, v in groups.items()}


def test_gaps_of_made_up_reports(spark):
    rows = [("a", dt.date(2024, 2, 9)), ("a", dt.date(2024, 2, 1)), ("a", dt.date(2024, 6, 30)), ("b", dt.date(2024, 8, 1)), ("c", dt.date(2023, 12, 31)), ("d", None)]
    period = (dt.date(2024, 1, 1), "2024-08-31")
    reported = months.reported_months(spark.createDataFrame(rows, "o string, d date"), "o", "d", *period)
    assert {tuple(r) for r in months.gaps(reported, "o", *period).collect()} == {
        ("a", dt.date(2024, 3, 1), dt.date(2024, 5, 1), 3), ("a", dt.date(2024, 7, 1), dt.date(2024, 8, 1), 2),
    }
    with pytest.raises(ValueError):
        months.reported_months(reported, "o", "d", "2020-01-01", "2026-01-01")


def test_types_are_inferred_from_all_values(spark):
    rows = [("f", "1", "2024-02-29", "1.5", "7"), ("f", "+2", "2023-02-30", "2", None), ("g", "1", "2024-01-01", "x", None), ("g", " 1", None, "1e3", None)]
    table = spark.createDataFrame(rows, "file_name string, a string, b string, c string, d string")
    declared = {"a": (F.col("a"), "integer"), "b": (F.col("b"), "date"), "c": (F.col("c"), "integer"), "d": (F.col("d"), "date")}
    assert {tuple(r) for r in contracts.retyped_columns(table, declared).collect()} == {
        ("f", "b", "date", "text", 2, 1), ("f", "c", "integer", "numeric", 2, 1), ("f", "d", "date", "integer", 1, 1),
        ("g", "a", "integer", "text", 2, 1), ("g", "c", "integer", "text", 2, 2),
    }


def _is_date(text):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)) and bool(dt.date.fromisoformat(text))
    except ValueError:
        return False
