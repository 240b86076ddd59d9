"""Row rules: a name plus a predicate that is TRUE for bad rows.

A row fails only when the predicate is TRUE; a NULL predicate (for example a comparison with
a NULL value) does not fail. Predicates are built lazily, because a Spark ``Column`` needs a
running session, so presets can be declared at import time.

In Spark NaN sorts above every number, so ``NaN > 5`` is TRUE; rules that test "above" add an
``isnan`` guard, while "below" comparisons need none. Comparisons stay plain so that a filter
on a rule reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.columns import as_date, blank, col, full_match, not_blank


@dataclass(frozen=True)
class Rule:
    """A named row rule. ``build()`` returns the predicate that is TRUE for failing rows."""

    name: str
    build: Callable[[], Column]
    columns: tuple[str, ...] = ()

    def fails(self) -> Column:
        """Strict boolean: TRUE for failing rows, FALSE otherwise (never NULL)."""
        return F.coalesce(self.build(), F.lit(False))

    def where(self) -> Column:
        """Filter condition for failing rows (a NULL predicate drops the row, like FALSE);
        kept bare so its comparisons can be pushed into the scan."""
        return self.build()


def not_blank_rule(name: str, column: str) -> Rule:
    """Fails when the value is NULL or empty after trimming spaces."""
    return Rule(name, lambda: blank(column), (column,))


def not_null_rule(name: str, column: str) -> Rule:
    """Fails when the value is NULL; blank strings pass."""
    return Rule(name, lambda: col(column).isNull(), (column,))


def none_missing_rule(name: str, columns: Sequence[str]) -> Rule:
    """Fails when any of the floating columns is NULL or NaN."""
    cols = tuple(columns)

    def build() -> Column:
        out = F.lit(False)
        for c in cols:
            out = out | col(c).isNull() | F.isnan(col(c))
        return out

    return Rule(name, build, cols)


def _not_nan(c: str) -> Column:
    return ~F.isnan(col(c))


def at_least_rule(name: str, column: str, low: float) -> Rule:
    """Fails when the value is below ``low``; NULL and NaN pass (NaN sorts above numbers).

    Written as a plain comparison so a filter on it reaches the Parquet scan."""
    return Rule(name, lambda: col(column) < F.lit(low), (column,))


def at_most_rule(name: str, column: str, high: float) -> Rule:
    """Fails when the value is above ``high``; NULL and NaN pass."""
    return Rule(name, lambda: (col(column) > F.lit(high)) & _not_nan(column), (column,))


def within_rule(name: str, column: str, low: float, high: float) -> Rule:
    """Fails when the value lies outside ``[low, high]``; NULL and NaN pass."""
    return Rule(name, lambda: ((col(column) < F.lit(low)) | (col(column) > F.lit(high))) & _not_nan(column), (column,))


def ordered_rule(name: str, low_column: str, high_column: str, numeric: bool = True) -> Rule:
    """Fails when both values are present and ``low_column > high_column``."""

    def build() -> Column:
        out = col(low_column) > col(high_column)
        return out & _not_nan(low_column) & _not_nan(high_column) if numeric else out

    return Rule(name, build, (low_column, high_column))


def keyword_floor_rule(name: str, text_column: str, keywords: Sequence[str], amount_column: str, floor: float) -> Rule:
    """Fails when the lower-cased text contains any keyword (as a substring) and the amount
    is below ``floor``."""
    words = tuple(k.lower() for k in keywords)

    def build() -> Column:
        text = F.lower(col(text_column))
        hit = F.lit(False)
        for w in words:
            hit = hit | text.contains(w)
        return hit & (col(amount_column) < F.lit(floor))

    return Rule(name, build, (text_column, amount_column))


def required_with_rule(name: str, required: str, when_present: str) -> Rule:
    """Fails when ``when_present`` is not blank but ``required`` is blank."""
    return Rule(name, lambda: not_blank(when_present) & blank(required), (required, when_present))


def like_rule(name: str, column: str, pattern: str) -> Rule:
    """Fails when a non-NULL value does not match the SQL ``LIKE`` pattern, ignoring case."""
    return Rule(name, lambda: col(column).isNotNull() & ~col(column).ilike(pattern), (column,))


def in_set_rule(name: str, column: str, allowed: Sequence[str]) -> Rule:
    """Fails when a non-NULL value is not one of ``allowed`` (exact, case-sensitive)."""
    values = tuple(allowed)
    return Rule(name, lambda: col(column).isNotNull() & ~col(column).isin(*values), (column,))


def matches_regex_rule(name: str, column: str, pattern: str) -> Rule:
    """Fails when a non-NULL value does not match ``pattern`` as a whole."""
    return Rule(name, lambda: col(column).isNotNull() & ~full_match(column, pattern), (column,))


def rejects_regex_rule(name: str, column: str, pattern: str) -> Rule:
    """Fails when the value matches ``pattern`` as a whole."""
    return Rule(name, lambda: full_match(column, pattern), (column,))


def min_length_rule(name: str, column: str, length: int) -> Rule:
    """Fails when a non-NULL value has fewer than ``length`` characters (code points)."""
    return Rule(name, lambda: F.length(col(column)) < F.lit(length), (column,))


def not_after_rule(name: str, columns: Sequence[str], as_of: date | str) -> Rule:
    """Fails when any of the date columns lies after ``as_of``."""
    cols = tuple(columns)
    limit = as_date(as_of)

    def build() -> Column:
        out = F.lit(False)
        for c in cols:
            out = out | (col(c) > F.lit(limit))
        return out

    return Rule(name, build, cols)


def in_period_rule(name: str, column: str, start: date | str, end: date | str) -> Rule:
    """Fails when a non-NULL date lies before ``start`` or after ``end`` (both inclusive)."""
    s, e = as_date(start), as_date(end)
    return Rule(name, lambda: (col(column) < F.lit(s)) | (col(column) > F.lit(e)), (column,))


def predicate_rule(name: str, build: Callable[[], Column], columns: Sequence[str] = ()) -> Rule:
    """A rule from any predicate builder."""
    return Rule(name, build, tuple(columns))
