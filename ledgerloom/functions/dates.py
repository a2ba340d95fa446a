"""Parsing of text dates and stamps, and derived period keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_ws

# Update and create stamps of the card feed, e.g. 2025-03-01-10.20.30.123456.
STAMP_FORMAT = "yyyy-MM-dd-HH.mm.ss.SSSSSS"
# Business dates of the card feed; single-digit month and day are accepted.
DAY_FORMAT = "yyyy-M-d"
# Stamp part of the movement identifier (19 characters).
ID_STAMP_FORMAT = "yyyy-MM-dd-HH.mm.ss"
END_OF_TIME = "9999-12-31"


def parse_stamp(c: Column | str) -> Column:
    """Stripped text stamp to a timestamp; blank, NULL or impossible give NULL."""
    return F.try_to_timestamp(strip_ws(c), F.lit(STAMP_FORMAT))


def parse_day(c: Column | str) -> Column:
    """Stripped ``yyyy-M-d`` text to a timestamp at midnight, else NULL."""
    return F.try_to_timestamp(strip_ws(c), F.lit(DAY_FORMAT))


def ts_literal(text: str) -> Column:
    """A timestamp literal read in the session time zone, like parsed stamps."""
    return F.lit(text).cast("timestamp")


def date_literal(text: str) -> Column:
    return F.lit(text).cast("date")


def period_key(ts: Column | str) -> Column:
    """Two-digit year and month as decimal(4,0): March 2025 is 2503."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyMM").cast("decimal(4,0)")
