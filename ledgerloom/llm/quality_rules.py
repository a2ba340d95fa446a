"""Rule-based text quality with a ledger of what each document failed.

Every rule is evaluated once.  The ledger keeps the measurements and one bit per failed
rule, so that policies can be changed, compared and taken apart without reading the texts
again.  All of it is made of Spark's built-in functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
# Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
# Words of the windows in which repeated passages are looked for.
WINDOW = 8

# Failing conditions over the measurements.  A rule's place is its bit in stored ledgers:
# add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letter_words < 80 * n_words",
}
# Versions of what a document must pass.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "web-1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of these rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hash of the window at each
    word.  Equal hashes meet by sorting; each window then adds the words it does not share
    with the one before it."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def covered(p: Column) -> Column:
        same = lambda x, i: F.coalesce(x["h"] == F.get(p, i)["h"], F.lit(False))
        at = F.array_compact(F.transform(p, lambda x, i: F.when(same(x, i + 1) | same(x, i - 1), x["at"])))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.sort_array(at), start, lambda sum_, x: F.struct(
            (sum_["words"] + F.least(F.lit(WINDOW), x - sum_["last"])).alias("words"), x.alias("last")), lambda sum_: sum_["words"])

    # The one-element array gives the sorted windows a name, so they are sorted once.
    found = F.transform(F.array(placed), covered)[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def measure(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` without their text, with its measurements.  A null text counts as empty."""
    others = [F.col(f"`{c}`") for c in rows.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    split = rows.select(F.struct(*others, F.lit(0)).alias("row"), body.alias("text"), F.array_remove(F.split(body, BLANKS), "").alias("words"))
    starts = F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))
    windows = F.when(F.size("words") >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    measured = split.select(
        "row", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"), lines.alias("lines"),
        F.size(F.filter("words", lambda w: F.regexp_like(w, F.lit(r"\p{L}")))).alias("n_letter_words"),
        F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"))
    counts = {"n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_repeat_words": repeated_words(F.col("windows"))}
    names = ["n_words", "word_chars", "n_symbols", "n_letter_words"]
    return measured.select(*[F.col(f"row.`{c}`") for c in rows.columns if c != text], *[F.col(c).cast("long") for c in names],
                           *[c.cast("long").alias(name) for name, c in counts.items()])


def write_ledger(rows: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """The ledger of ``rows``: their other columns, the measurements and ``failures``, a bit
    per failed rule.  It is written to ``folder`` and read back.

    Every row has a line, repeated ones too.  Input columns must not be named like the
    measurements."""
    failed = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, condition in enumerate(RULES.values())]
    measure(rows, text).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), failed)).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def fails(policy: tuple[str, ...]) -> Column:
    """Whether a document of the ledger breaks a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) != 0


def ablate(ledger: DataFrame, policy: tuple[str, ...]) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only it removes,
    which the policy would keep without the rule.

    Documents are first counted per combination of failed rules, so that at most one row
    per combination is shuffled."""
    combined = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(F.count("*").alias("n"))
    of = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    sums = combined.agg(*[F.struct(F.lit(rule).alias("rule"), of(F.col("bits").bitwiseAND(F.lit(mask((rule,)))) != 0).alias("n_failed"),
                                   of(F.col("bits") == mask((rule,))).alias("n_only")).alias(rule) for rule in policy])
    return sums.select(F.inline(F.array(*policy)))


def run_judge_documents(spark: SparkSession, sf_dir: str, policy: str = "web-1") -> DataFrame:
    """Measurements and verdict of every document by a policy, with what each of the
    policy's rules contributes written beside the ledger."""
    folder = run_folder(spark, "quality")
    ledger = write_ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text"), f"{folder}/ledger")
    ablate(ledger, POLICIES[policy]).write.parquet(f"{folder}/rules")
    return ledger.withColumns({"base_failed": fails(POLICIES["base"]), "kept": ~(fails(POLICIES["base"]) | fails(POLICIES[policy]))})
