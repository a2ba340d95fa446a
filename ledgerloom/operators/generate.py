"""Seeded synthetic tables built from column rules.

Every value is drawn from a 64-bit hash of (seed, column, row key), so a row's
values depend only on its key and the seed: the same input gives the same
rows whatever the partitioning or the order of rows.  Draws are plain column
expressions; nothing is generated on the driver.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Given names and family names for synthetic people (ASCII letters only).
FIRST_NAMES = ["Anna", "Marco", "Giulia", "Luca", "Sara", "Paolo", "Elena", "Davide", "Chiara", "Matteo",
               "Laura", "Andrea", "Marta", "Simone", "Irene", "Fabio", "Silvia", "Enrico", "Valeria", "Pietro"]
LAST_NAMES = ["Rossi", "Bianchi", "Ferrari", "Esposito", "Romano", "Colombo", "Ricci", "Marino", "Greco",
              "Bruno", "Gallo", "Conti", "DeLuca", "Mancini", "Costa", "Giordano", "Rizzo", "Lombardi",
              "Moretti", "Barbieri"]
# Mail domains for synthetic addresses.
MAIL_DOMAINS = ["example.com", "example.org", "mail.example.net", "post.example.it"]


@dataclass
class ColumnRule:
    """How to draw one column: ``int`` (lo..hi), ``unique_int`` (lo..hi, no
    value twice), ``date`` (lo..hi), ``full_name`` or ``email`` (both built
    from the row's drawn names)."""
    kind: str
    lo: object = None
    hi: object = None
    params: dict = field(default_factory=dict)


def draw(seed: int, column: str, key: Column) -> Column:
    """A non-negative 63-bit draw for (seed, column, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(column), key), F.lit(2 ** 62))


def pick(values: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (h % len(values) + 1).cast("int"))


def generate_columns(keys: DataFrame, key: str, rules: dict[str, ColumnRule], seed: int) -> DataFrame:
    """One row per row of ``keys`` with ``key`` kept and every ruled column drawn."""
    k = F.col(key)
    first = pick(FIRST_NAMES, draw(seed, "first_name", k))
    last = pick(LAST_NAMES, draw(seed, "last_name", k))
    cols = [k]
    for name, rule in rules.items():
        h = draw(seed, name, k)
        if rule.kind == "int":
            c = (F.lit(rule.lo) + h % (rule.hi - rule.lo + 1)).cast("int")
        elif rule.kind == "unique_int":
            c = unique_in_range(k, rule.lo, rule.hi, seed, name)
        elif rule.kind == "date":
            span = (rule.hi - rule.lo).days + 1
            c = F.date_add(F.lit(rule.lo).cast("date"), (h % span).cast("int"))
        elif rule.kind == "full_name":
            c = F.concat_ws(" ", first, last)
        elif rule.kind == "email":
            c = F.concat(F.lower(first), F.lit("."), F.lower(last), (h % 1000).cast("string"), F.lit("@"),
                         pick(MAIL_DOMAINS, draw(seed, "domain", k)))
        else:
            raise ValueError(f"unknown column rule {rule.kind!r}")
        cols.append(c.alias(name))
    return keys.select(*cols)


def _coprime_step(size: int, seed: int, column: str) -> int:
    """A multiplier coprime with ``size``, chosen from the seed and column."""
    step = (zlib.crc32(f"{seed}:{column}".encode()) % max(size - 1, 1)) + 1
    while math.gcd(step, size) != 1:
        step += 1
    return step


def unique_in_range(row: Column, lo: int, hi: int, seed: int, column: str) -> Column:
    """Row numbers 0..size-1 mapped one-to-one onto lo..hi by an affine
    permutation ``(a * row + b) mod size`` with ``a`` coprime to the size."""
    size = hi - lo + 1
    a = _coprime_step(size, seed, column)
    b = zlib.crc32(f"{column}:{seed}".encode()) % size
    return (F.lit(lo) + F.pmod(row * F.lit(a) + F.lit(b), F.lit(size))).cast("int")


def generate_table(spark: SparkSession, n: int, rules: dict[str, ColumnRule], seed: int) -> DataFrame:
    """A table of ``n`` rows drawn from column rules over ``spark.range(n)``.
    Asking for more rows than a unique column's range can hold is refused."""
    for name, rule in rules.items():
        if rule.kind == "unique_int" and n > rule.hi - rule.lo + 1:
            raise ValueError(f"{n} rows do not fit the {rule.hi - rule.lo + 1} unique values of {name!r}")
    return generate_columns(spark.range(n).withColumnRenamed("id", "row_id"), "row_id", rules, seed).drop("row_id")
