"""Typing rules that turn raw text into numbers and dates.

Raw extracts hold every value as text, dirty values included. These rules
never raise, whatever the session's ANSI setting: text that does not read
cleanly becomes NULL. Each rule is a built-in Spark expression, so it stays
inside whole-stage code generation. Rules applied to a named column are
written as SQL text (``*_sql``), so a projection of many typed columns is
built in a single call; the same rules apply to computed Columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nothing may follow, not even the final line feed that "$" lets pass.
END = "(?!.|[^.])"
# A plain decimal number: optional sign, digits with an optional fraction, no
# exponent and no thousands separators.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)" + END
# Year-month-day with a four-digit year and one- or two-digit month and day.
LENIENT_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + END
# Exactly yyyy-MM-dd.
STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + END


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def plain_decimal_sql(name: str) -> str:
    t = f"trim({_quote(name)})"
    return f"CASE WHEN {t} RLIKE '{PLAIN_DECIMAL}' THEN {t} END"


def to_double_sql(name: str) -> str:
    return f"try_cast({plain_decimal_sql(name)} AS DOUBLE)"


def to_decimal_sql(name: str, precision: int, scale: int = 2) -> str:
    return f"try_cast({plain_decimal_sql(name)} AS DECIMAL({precision},{scale}))"


def to_int_sql(name: str) -> str:
    return f"try_cast(try_cast({plain_decimal_sql(name)} AS DECIMAL(38,18)) AS INT)"


def to_date_lenient_sql(name: str) -> str:
    t = f"trim({_quote(name)})"
    return f"CASE WHEN {t} RLIKE '{LENIENT_DATE}' THEN try_to_date({t}, 'yyyy-M-d') END"


def to_date_strict_sql(name: str) -> str:
    c = _quote(name)
    return f"CASE WHEN {c} RLIKE '{STRICT_DATE}' THEN try_to_date({c}, 'yyyy-MM-dd') END"


def typed_sql(name: str, spark_type: str) -> str:
    """SQL text typing a text column by the gold rule for a declared type."""
    t = spark_type.strip().lower()
    if t == "string":
        return _quote(name)
    if t == "int":
        return to_int_sql(name)
    if t == "date":
        return to_date_lenient_sql(name)
    if t.startswith("decimal("):
        precision, scale = (int(x) for x in t[len("decimal("):-1].split(","))
        return to_decimal_sql(name, precision, scale)
    raise ValueError(f"no typing rule for {spark_type!r}")


def _plain(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t)


def plain_decimal_text(c: str | Column) -> Column:
    """The value trimmed of spaces when it is a plain decimal number, else NULL."""
    return F.expr(plain_decimal_sql(c)) if isinstance(c, str) else _plain(c)


def to_double(c: str | Column) -> Column:
    """Plain decimal text (spaces around allowed) as a double; anything else NULL."""
    return F.expr(to_double_sql(c)) if isinstance(c, str) else _plain(c).try_cast("double")


def to_decimal(c: str | Column, precision: int, scale: int = 2) -> Column:
    """Decimal text rounded half up to ``scale`` places; NULL if unreadable or too wide."""
    if isinstance(c, str):
        return F.expr(to_decimal_sql(c, precision, scale))
    return _plain(c).try_cast(f"decimal({precision},{scale})")


def to_int(c: str | Column) -> Column:
    """Decimal text with its fraction dropped ('2019.6' gives 2019); NULL if unreadable."""
    if isinstance(c, str):
        return F.expr(to_int_sql(c))
    return _plain(c).try_cast("decimal(38,18)").try_cast("int")


def to_date_lenient(c: str | Column) -> Column:
    """Year-month-day text with 1- or 2-digit month and day naming a real date."""
    if isinstance(c, str):
        return F.expr(to_date_lenient_sql(c))
    t = F.trim(c)
    return F.when(t.rlike(LENIENT_DATE), F.try_to_date(t, "yyyy-M-d"))


def to_date_strict(c: str | Column) -> Column:
    """Only text of exactly the form yyyy-MM-dd naming a real date; no trimming."""
    if isinstance(c, str):
        return F.expr(to_date_strict_sql(c))
    return F.when(c.rlike(STRICT_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def typed(c: str, spark_type: str) -> Column:
    """Text typed by the gold rule for a declared type: string, int, decimal(p,s) or date."""
    return F.expr(typed_sql(c, spark_type))
