"""Text normal forms used to compare names regardless of case and padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written in place of a missing value by the cleaning jobs.
MISSING = "NA"
# Token that some extracts use for a missing value.
NAN_TOKEN = "NaN"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Removes white space (not only spaces) from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def folded(c: str | Column) -> Column:
    """Trimmed of surrounding white space and lower-cased."""
    return F.lower(strip_ws(c))


def normal_name(c: str | Column) -> Column:
    """Trimmed, inner white-space runs made single spaces, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def is_blank_or_nan(c: str | Column) -> Column:
    """True when NULL, or when trimmed of spaces the text is '' or 'NaN'."""
    t = F.trim(_col(c))
    return _col(c).isNull() | (t == "") | (t == NAN_TOKEN)


def claim_type_stratum(c: str | Column) -> Column:
    """Claim type trimmed and lower-cased; '', 'na' and NULL become 'unknown'."""
    t = folded(c)
    return F.when(t.isNull() | t.isin("", "na"), F.lit("unknown")).otherwise(t)
