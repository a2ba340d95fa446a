"""How values flow through exported ETL mappings: the fields each expression uses, and the
source fields behind every target field.

A mapping is a small graph of fields inside one document, so it is followed inside the
document's row with array functions.  Circles end by themselves because every field is
passed through once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import run_folder
from ledgerloom.sources import mappings
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

# Characters that no XML document can hold: one stands between the ends of a link, one
# between the parts of a field's full name.  Links kept as text are compared by hash.
TO, IN = "\u001e", "\u001f"


def nested(column: Column, *names: str) -> Column:
    """All elements found below ``column`` by the path ``names``, each level an array."""
    for name in names:
        column = F.flatten(F.array_compact(F.transform(column, lambda x: x[name])))
    return column


def link(a: Column, b: Column) -> Column:
    return F.concat(a, F.lit(TO), b)


def start(e: Column) -> Column:
    return F.substring_index(e, TO, 1)


def end(e: Column) -> Column:
    return F.substring_index(e, TO, -1)


def crossings(links: Column, node: Column) -> Column:
    """Links that lead past ``node``: from every link into it to every link out of it."""
    into = F.filter(links, lambda e: F.endswith(e, F.concat(F.lit(TO), node)))
    out = F.transform(F.filter(links, lambda e: F.startswith(e, F.concat(node, F.lit(TO)))), end)
    return F.flatten(F.transform(into, lambda i: F.transform(out, lambda o: link(start(i), o))))


def code(transformation: Column) -> Column:
    """(field, text) of every field; ``text`` is its expression without text literals."""
    return F.transform(F.filter(transformation["TRANSFORMFIELD"], lambda f: f["_NAME"] != ""), lambda f: F.struct(
        f["_NAME"].alias("field"), F.regexp_replace(f["_EXPRESSION"], F.lit("'[^']*'"), F.lit(" ")).alias("text")))


def uses(code: Column, owner: Column | None = None) -> Column:
    """A link for every field that occurs as a whole word in the text of another or the same
    field.  Fields are named in full if ``owner`` is given."""
    full = lambda name: name if owner is None else field_node("step", owner, name)
    word = lambda name: F.concat(F.lit(r"(?<![\p{L}\p{N}_])\Q"), name, F.lit(r"\E(?![\p{L}\p{N}_])"))
    inputs = lambda f: F.filter(code, lambda g: F.contains(f["text"], g["field"]) & F.regexp_like(f["text"], word(g["field"])))
    with_text = F.filter(code, lambda f: f["text"] != "")
    return F.flatten(F.transform(with_text, lambda f: F.transform(inputs(f), lambda g: link(full(g["field"]), full(f["field"])))))


def document_mappings(parsed: DataFrame) -> DataFrame:
    """One row per mapping of every well-formed document, with the document's sources and targets."""
    folders = nested(F.col("doc.REPOSITORY"), "FOLDER")
    return (parsed.filter("well_formed")
            .select("doc_id", folders.alias("folders"))
            .select("doc_id", nested(F.col("folders"), "SOURCE").alias("sources"),
                    nested(F.col("folders"), "TARGET").alias("targets"), F.explode(nested(F.col("folders"), "MAPPING")).alias("m")))


def mapping_expression_inputs(parsed: DataFrame) -> DataFrame:
    """Fields that each non-empty output expression of an Expression transformation uses,
    directly or through the expressions of other fields.  A field in a circle uses itself."""
    names = ["doc_id", "mapping_name", "transformation_name"]
    found = (document_mappings(parsed).select("doc_id", "m", F.explode("m.TRANSFORMATION").alias("t"))
             .filter(F.col("t._TYPE") == mappings.EXPRESSION_TYPE)
             .select("doc_id", F.col("m._NAME").alias("mapping_name"), F.col("t._NAME").alias("transformation_name"),
                     F.filter("t.TRANSFORMFIELD", lambda f: (f["_PORTTYPE"] == mappings.OUTPUT_PORT) & (f["_EXPRESSION"] != ""))
                     ["_NAME"].alias("outputs"), code(F.col("t")).alias("code"))
             .select(*names, "outputs", F.array_distinct(uses(F.col("code"))).alias("direct")))
    through = F.array_distinct(F.transform("direct", end))
    every = F.aggregate(through, F.col("direct"), lambda links, node: F.array_union(links, crossings(links, node)))
    return (found.select(*names, "outputs", "direct", F.explode(every).alias("e"))
            .filter(F.array_contains("outputs", end(F.col("e"))))
            .groupBy(*names, end(F.col("e")).alias("field_name"), start(F.col("e")).alias("used_field"))
            .agg(F.max(F.array_contains("direct", F.col("e"))).alias("is_direct")))


def field_node(kind: Column | str, owner: Column, field: Column) -> Column:
    """Full name of a field: ``kind`` is source, target or step (a transformation)."""
    return F.concat_ws(IN, F.lit(kind) if isinstance(kind, str) else kind, owner, field)


def mapping_lineage(parsed: DataFrame) -> DataFrame:
    """The source fields behind every field of the targets that a mapping writes to; one row
    without a source for a target field that none reaches.

    Values follow the connectors between instances and, within a transformation, the
    expressions.  Fields of transformations are taken out one by one, linking what leads
    into each to what leads out of it, until only links from sources to targets are left."""
    m, none = F.col("m"), F.array().cast("array<string>")
    graph = document_mappings(parsed).select(
        "doc_id", m["_NAME"].alias("mapping_name"), "sources", "targets", m["CONNECTOR"].alias("connectors"),
        F.coalesce(m["TRANSFORMATION"]["_NAME"], none).alias("steps"),
        F.transform(m["TRANSFORMATION"], lambda t: F.struct(t["_NAME"].alias("owner"), code(t).alias("code"))).alias("code"))
    # A table can be source and target: the end of the connector tells which one is meant.
    kind = lambda owner, other: F.when(F.array_contains("steps", owner), "step").otherwise(other)
    connected = F.transform("connectors", lambda c: link(
        field_node(kind(c["_FROMINSTANCE"], "source"), c["_FROMINSTANCE"], c["_FROMFIELD"]),
        field_node(kind(c["_TOINSTANCE"], "target"), c["_TOINSTANCE"], c["_TOFIELD"])))
    computed = F.flatten(F.array_compact(F.transform("code", lambda t: uses(t["code"], t["owner"]))))
    links = F.array_distinct(F.concat(F.coalesce(connected, none), F.coalesce(computed, none)))
    head = ["doc_id", "mapping_name", "targets", "sources", F.col("connectors._TOINSTANCE").alias("ends")]
    graph = graph.select(*head, links.alias("links"))
    # Fields that nothing leads into or out of have no links to pass on.
    inner = F.filter(F.array_union(F.transform("links", start), F.transform("links", end)), lambda n: F.startswith(n, F.lit(f"step{IN}")))
    past = lambda found, node: F.array_union(
        F.filter(found, lambda e: (start(e) != node) & (end(e) != node)), crossings(found, node))
    declared = F.flatten(F.array_compact(F.transform("sources", lambda s: F.transform(
        s["SOURCEFIELD"], lambda f: field_node("source", s["_NAME"], f["_NAME"])))))
    names = ["doc_id", "mapping_name", "target_name", "target_field"]
    reached = (graph.select("doc_id", "mapping_name", declared.alias("declared"), F.explode(F.aggregate(inner, F.col("links"), past)).alias("e"))
               .filter(F.array_contains("declared", start(F.col("e"))))
               .select("doc_id", "mapping_name", F.split(start(F.col("e")), IN).alias("a"), F.split(end(F.col("e")), IN).alias("b"))
               .select("doc_id", "mapping_name", F.col("b")[1].alias("target_name"), F.col("b")[2].alias("target_field"),
                       F.col("a")[1].alias("source_name"), F.col("a")[2].alias("source_field")))
    fields = (graph.select("doc_id", "mapping_name", "ends", F.explode("targets").alias("t")).filter(F.array_contains("ends", F.col("t._NAME")))
              .select("doc_id", "mapping_name", F.col("t._NAME").alias("target_name"), F.explode("t.TARGETFIELD._NAME").alias("target_field")))
    return fields.distinct().join(reached.distinct(), names, "left")


def run_mapping_expression_inputs(spark: SparkSession, base: str) -> DataFrame:
    return mapping_expression_inputs(mappings.parse_documents(read_table(spark, base, "mapping_flows")))


def run_mapping_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Trace the target fields and record the documents that are not well-formed."""
    parsed = mappings.parse_documents(read_table(spark, base, "mapping_flows"))
    Warehouse(spark, run_folder(spark, "mapping_lineage")).overwrite(mappings.malformed_documents(parsed), "mapping_flows_rejected")
    return mapping_lineage(parsed)
