"""Compares Spark results with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

RAW = ("claims", "patient_records", "subscriber", "hospital", "disease", "policy_group", "subgroup", "grpsubgrp", "plan_premium")


def duckdb_rows(sql: str, raw_dir: str, as_of: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(raw_dir) / (t + '.parquet')}')")
    if as_of:
        sql = sql.replace("current_date", f"DATE '{as_of}'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(Decimal("0.0000001")).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def _same_row(a: tuple, b: tuple) -> bool:
    """Equal, but for the last digits that sums of floats leave open."""
    same = lambda x, y: x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-12, abs_tol=1.1e-9))
    return len(a) == len(b) and all(map(same, a, b))


def assert_matches(df, sql: str, raw_dir: str, as_of: str | None = None, columns: list[str] | None = None):
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(sql, raw_dir, as_of)
    if columns is None:
        assert df.columns == names, (df.columns, names)
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want and not all(map(_same_row, got, want)):
        diff_got = [r for r in got if r not in want][:5]
        diff_want = [r for r in want if r not in got][:5]
        raise AssertionError(f"rows differ: spark-only {diff_got}; sql-only {diff_want}")
