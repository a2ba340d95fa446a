"""Fan one validated input out to several outputs.

Each output rule selects columns, adds derived columns, optionally joins
external data, and is written with its own format, options and name.  The
input is persisted once (memory and disk; a lost block is recomputed from its
lineage) so the outputs do not each re-read and re-validate the source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class OutputRule:
    rule_name: str
    output_name: str
    column_selection: list[str]
    column_enrichment: dict[str, str] = field(default_factory=dict)
    external_data: DataFrame | None = None
    join_on: list[str] = field(default_factory=list)
    join_how: str = "left"
    write_format: str = "parquet"
    write_options: dict[str, str] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    naming_convention: str | None = None

    def name(self) -> str:
        """The output name, its first dash-separated token replaced by the
        naming convention when one is set."""
        if not self.naming_convention:
            return self.output_name
        parts = self.output_name.split("-", 1)
        return self.naming_convention + ("-" + parts[1] if len(parts) > 1 else "")


def shape(df: DataFrame, rule: OutputRule) -> DataFrame:
    out = df.select(*rule.column_selection)
    if rule.external_data is not None:
        out = out.join(rule.external_data, rule.join_on, rule.join_how)
    if rule.column_enrichment:
        out = out.withColumns({k: F.expr(v) for k, v in rule.column_enrichment.items()})
    return out


def distribute(df: DataFrame, rules: list[OutputRule], folder: str) -> DataFrame:
    """Write one output per rule below ``folder``; return, per rule, the
    output name, format, path and the number of rows read back."""
    spark = df.sparkSession
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    summary = []
    try:
        for rule in rules:
            path = f"{folder}/{rule.name()}"
            writer = shape(source, rule).write.mode("errorifexists").format(rule.write_format).options(
                **rule.write_options)
            if rule.partition_by:
                writer = writer.partitionBy(*rule.partition_by)
            writer.save(path)
            back = spark.read.format(rule.write_format).options(**rule.write_options).load(path)
            summary.append(back.agg(F.lit(rule.rule_name).alias("rule_name"), F.lit(rule.name()).alias("output_name"),
                                    F.lit(rule.write_format).alias("format"), F.lit(path).alias("path"),
                                    F.count(F.lit(1)).alias("n_rows")))
    finally:
        source.unpersist()
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out
