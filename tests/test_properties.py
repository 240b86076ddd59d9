"""Property tests: exact rounding against Python fractions, and CSV field splitting against
the csv module, on generated inputs."""

from __future__ import annotations

import csv
import io
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from qualitas.functions.columns import rounded_ratio


def _round_fraction(x: Fraction, half_even: bool) -> Fraction:
    scaled = x * 100
    floor = scaled.numerator // scaled.denominator
    rest = scaled - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and (not half_even or floor % 2 == 1)):
        floor += 1
    return Fraction(floor, 100)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=50, max_size=200))
def test_rounded_ratio_matches_fractions(spark, pairs):
    pairs = pairs + [(1, 800), (3, 800), (5, 8000), (1, 3), (2, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        rounded_ratio("n", "d", multiplier=100, scale=2).alias("up"),
        rounded_ratio("n", "d", multiplier=100, scale=2, half_even=True).alias("even"),
    ).collect()
    for (n, d), row in zip(pairs, got):
        exact = Fraction(100 * n, d)
        assert row.up == float(_round_fraction(exact, False))
        assert row.even == float(_round_fraction(exact, True))


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\t€é-N/A')), max_size=8)
