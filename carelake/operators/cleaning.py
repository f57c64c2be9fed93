"""Cleaning operators: header repair, missing-value markers, exact dedup, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import MISSING, NAN_TOKEN


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames the columns present in ``mapping``; others are untouched."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_headers(df: DataFrame, spaces_to_underscores: bool = False) -> DataFrame:
    """Strips and lower-cases column names; optionally turns spaces into '_'.

    Rejects a rename that would make two columns share a name.
    """
    names = []
    for c in df.columns:
        n = c.strip().lower()
        if spaces_to_underscores:
            n = n.replace(" ", "_")
        names.append(n)
    if len(set(names)) != len(names):
        raise ValueError(f"normalised headers collide: {df.columns} -> {names}")
    return df.toDF(*names)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _q(name: str) -> str:
    """A column name quoted for SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def _lit(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_nan_token(df: DataFrame, token: str = NAN_TOKEN, marker: str = MISSING) -> DataFrame:
    """In every text column, a value equal to ``token`` after trimming spaces becomes ``marker``.

    The comparison is case-sensitive ('nan' stays). One projection for all
    columns, written as SQL expressions so that building it is one call.
    """
    text = set(string_columns(df))
    return df.selectExpr(
        *[
            f"CASE WHEN trim({_q(c)}) = {_lit(token)} THEN {_lit(marker)} ELSE {_q(c)} END AS {_q(c)}"
            if c in text
            else _q(c)
            for c in df.columns
        ]
    )


def fill_missing(df: DataFrame, marker: str = MISSING) -> DataFrame:
    """NULL text becomes ``marker``; non-text columns keep their NULLs."""
    text = set(string_columns(df))
    return df.selectExpr(
        *[f"coalesce({_q(c)}, {_lit(marker)}) AS {_q(c)}" if c in text else _q(c) for c in df.columns]
    )


def missing_condition(c: str, text: bool, trim_nan: bool) -> Column:
    """NULL, '' or 'NaN' (trimmed first when ``trim_nan``); non-text columns count NULL only."""
    col = F.col(f"`{c}`")
    if not text:
        return col.isNull()
    probe = F.trim(col) if trim_nan else col
    return col.isNull() | (col == "") | (probe == NAN_TOKEN)


def missing_count_columns(df: DataFrame, trim_nan: bool = False) -> list[Column]:
    """One ``count_if`` per column, named after the column, for a single aggregation pass."""
    text = set(string_columns(df))
    return [F.count_if(missing_condition(c, c in text, trim_nan)).alias(c) for c in df.columns]


def profile_missing(df: DataFrame, source: str, trim_nan: bool = False) -> DataFrame:
    """Missing-value counts per column as rows (source, column_name, missing).

    A single aggregation computes all counts (partial counts merge map-side),
    and the one wide row is turned into long rows with ``stack``.
    """
    wide = df.agg(*missing_count_columns(df, trim_nan))
    n = len(df.columns)
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', `{c}`" for c in df.columns)
    return wide.selectExpr(f"stack({n}, {pairs}) AS (column_name, missing)").select(
        F.lit(source).alias("source"), "column_name", F.col("missing").cast("bigint").alias("missing")
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keeps one of each set of rows equal in every column."""
    return df.distinct()


def typed_projection(df: DataFrame, columns, sources: dict[str, str] | None = None) -> DataFrame:
    """Selects, orders and types columns by a specification.

    ``columns`` is a sequence of objects with ``name`` and ``type`` (the
    table specifications); ``sources`` maps an output name to a differently
    named input column. Text is typed by the gold rule, so unreadable values
    become NULL and never raise.
    """
    from ..functions.parsing import typed_sql

    sources = sources or {}
    return df.selectExpr(*[f"{typed_sql(sources.get(c.name, c.name), c.type)} AS {_q(c.name)}" for c in columns])
