"""Trimming and defaulting of padded text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding found in extracted text: spaces and tabs.  Spark's plain trim() only
# removes spaces, so tabs need an explicit trim set.
PADDING = " \t"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove spaces and tabs at both ends; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(PADDING))


def blank_to_null(c: Column | str) -> Column:
    """The stripped value, or NULL when it is NULL or empty after stripping."""
    return F.nullif(strip_ws(c), F.lit(""))


def default_blank(c: Column | str, default: str) -> Column:
    """The stripped value, or ``default`` when it is NULL or blank."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def flag(predicate: Column, yes, no) -> Column:
    """Two-valued flag: ``yes`` where the predicate holds, ``no`` otherwise
    (a NULL predicate takes ``no``)."""
    return F.when(predicate, F.lit(yes)).otherwise(F.lit(no))


def full_name(first: Column | str, last: Column | str, skip_nulls: bool = True) -> Column:
    """First and last name joined by one space.

    ``skip_nulls`` drops a NULL part (both NULL give ''); otherwise any NULL
    part makes the whole name NULL, as SQL string concatenation does.
    """
    if skip_nulls:
        return F.concat_ws(" ", col_of(first), col_of(last))
    return F.concat(col_of(first), F.lit(" "), col_of(last))
