"""Readers for the raw extracts (the bronze layer).

Extracts arrive as Parquet, as CSV files with a header, or (claims) as one
JSON document spanning many lines. Every reader keeps values as text and
never infers types from the data, so dirty values reach the cleaning jobs
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..specs import RAW_COLUMNS, RAW_SOURCES

# Types of the raw columns that are not text (claims arrive as a typed document).
RAW_TYPES = {("claims", "claim_id"): "bigint", ("claims", "received_at"): "timestamp"}


def raw_schema(source: str) -> str:
    """The declared schema of a raw Parquet extract."""
    return ", ".join(f"`{c}` {RAW_TYPES.get((source, c), 'string')}" for c in RAW_COLUMNS[source])


FORMATS = ("parquet", "csv", "json")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header; every column read as text, padding kept."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        .csv(path)
    )


def read_json_document(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """JSON records with every primitive read as text.

    ``multiline`` reads files that each hold one JSON array or object spanning
    lines (one task per file, so a feed should arrive as many files); set it
    to False for JSON Lines, which Spark splits freely.
    """
    return spark.read.option("multiLine", multiline).option("primitivesAsString", True).json(path)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Parquet files; with a declared schema no footer is read to infer one."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def raw_path(raw_dir: str, source: str, fmt: str = "parquet") -> str:
    ext = {"parquet": "parquet", "csv": "csv", "json": "json"}[fmt]
    return f"{raw_dir.rstrip('/')}/{source}.{ext}"


def read_raw(spark: SparkSession, raw_dir: str, source: str, fmt: str = "parquet") -> DataFrame:
    """One raw extract, found as ``<raw_dir>/<source>.<fmt>`` (a file or a folder)."""
    if source not in RAW_SOURCES:
        raise ValueError(f"unknown raw source {source!r}; expected one of {RAW_SOURCES}")
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    path = raw_path(raw_dir, source, fmt)
    if fmt == "parquet":
        return read_parquet(spark, path, raw_schema(source))
    if fmt == "csv":
        return read_csv_text(spark, path)
    return read_json_document(spark, path)


class RawTables:
    """The eight raw extracts of one delivery, read lazily on first use."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet", formats: dict | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = fmt
        self.formats = dict(formats or {})
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, source: str) -> DataFrame:
        if source not in self._cache:
            fmt = self.formats.get(source, self.fmt)
            self._cache[source] = read_raw(self.spark, self.raw_dir, source, fmt)
        return self._cache[source]
