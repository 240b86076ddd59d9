"""Checking tables and delivered files against their declared contract.

A contract is a ``StructType`` (or a DDL string). The comparison works on schemas only, so it
reads no data: it reports columns the table adds, columns it lacks and columns whose type
differs. A renamed column shows as one missing and one added column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import full_match, with_computed_once
from ..sources.extracts import strict_date

CHANGE_SCHEMA = "column_name string, change string, expected_type string, actual_type string"


def schema_changes(spark: SparkSession, df: DataFrame, contract: StructType | str) -> DataFrame:
    """``column_name, change, expected_type, actual_type`` for every column that is
    ``added``, ``missing`` or ``retyped`` relative to ``contract``; no rows when the table
    matches. Names compare exactly (case-sensitive)."""
    expected = StructType.fromDDL(contract) if isinstance(contract, str) else contract
    want = {f.name: f.dataType.simpleString() for f in expected.fields}
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(n, "added", None, t) for n, t in have.items() if n not in want]
    rows += [(n, "missing", t, None) for n, t in want.items() if n not in have]
    rows += [(n, "retyped", want[n], have[n]) for n in want if n in have and want[n] != have[n]]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


# Types that the text of a column can have, narrowest first; any text fits the last one.
TEXT_TYPES = ("integer", "numeric", "date", "text")


def _misfits(value: Column) -> dict[str, Column]:
    """Whether a text value is there and is not of a type."""
    integer = full_match(value, "[+-]?[0-9]+")
    numeric = full_match(value, r"[+-]?[0-9]+(\.[0-9]+)?")
    return {"integer": ~integer, "numeric": ~numeric, "date": value.isNotNull() & strict_date(value).isNull()}


def retyped_columns(rows: DataFrame, declared: dict[str, tuple[Column, str]]) -> DataFrame:
    """Columns of delivered files with values that don't have the declared type.

    ``rows`` has a ``file_name`` and the fields as text; ``declared`` gives for each column name its text (NULL
    for no value) and its type, 'integer', 'numeric' or 'date'. Returns ``file_name, column_name, declared_type,
    found_type, values, misfit_values``; ``found_type`` is the first of ``TEXT_TYPES`` that all values of the column
    in the file fit. One aggregate tests all types of all columns, with partial counts before the shuffle.
    """
    values = with_computed_once(rows, ["file_name"], {name: text for name, (text, _) in declared.items()})
    counts, columns = [], []
    for i, (name, (_, wanted)) in enumerate(declared.items()):
        counts.append(F.count(F.col(name)).alias(f"_n{i}"))
        counts += [F.count_if(misfit).alias(f"_{kind}{i}") for kind, misfit in _misfits(F.col(name)).items()]
        found = F.lit(TEXT_TYPES[-1])
        for kind in reversed(TEXT_TYPES[:-1]):
            found = F.when(F.col(f"_{kind}{i}") == 0, F.lit(kind)).otherwise(found)
        columns.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(wanted).alias("declared_type"), found.alias("found_type"),
            F.col(f"_n{i}").alias("values"), F.col(f"_{wanted}{i}").alias("misfit_values"),
        ))
    return values.groupBy("file_name").agg(*counts).select("file_name", F.inline(F.array(*columns))).filter("misfit_values > 0")
