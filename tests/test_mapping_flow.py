"""Fields used by expressions and sources behind target fields, against a walk through the
parsed documents.  Documents written out here are made up for the tests."""

from __future__ import annotations

import re
from xml.etree import ElementTree

import pytest

from ledgerloom.plans import mapping_flow
from ledgerloom.sources.tables import read_table

DOCS = "doc_id long, file_name string, xml string"


def used_in(expression, names):
    text = re.sub("'[^']*'", " ", expression)
    return {n for n in names if re.search(rf"(?<!\w){re.escape(n)}(?!\w)", text)}


def reach(start, steps):
    found, waiting = set(), list(steps.get(start, ()))
    while waiting:
        node = waiting.pop()
        if node not in found:
            found.add(node)
            waiting += steps.get(node, ())
    return found


def walk(docs):
    """(inputs, lineage) of all documents, field by field."""
    inputs, lineage = set(), set()
    for doc in docs:
        try:
            root = ElementTree.fromstring(doc["xml"])
        except ElementTree.ParseError:
            continue
        sources = {(s.get("NAME"), f.get("NAME")) for s in root.iter("SOURCE") for f in s.iter("SOURCEFIELD")}
        for m in root.iter("MAPPING"):
            steps, inside = {}, {t.get("NAME") for t in m.iter("TRANSFORMATION")}
            for t in m.iter("TRANSFORMATION"):
                fields = {f.get("NAME"): f for f in t.iter("TRANSFORMFIELD")}
                uses = {n: used_in(f.get("EXPRESSION") or "", fields) for n, f in fields.items()}
                steps |= {("in", t.get("NAME"), n): {("in", t.get("NAME"), u) for u in found} for n, found in uses.items()}
                for n, f in fields.items():
                    if t.get("TYPE") == "Expression" and f.get("PORTTYPE") == "OUTPUT" and f.get("EXPRESSION"):
                        inputs |= {(doc["doc_id"], m.get("NAME"), t.get("NAME"), n, u, u in uses[n]) for u in reach(n, uses)}
            ends = set()
            for c in m.iter("CONNECTOR"):
                a, b = c.get("FROMINSTANCE"), c.get("TOINSTANCE")
                ends.add(b)
                steps.setdefault(("in" if b in inside else "target", b, c.get("TOFIELD")), set()).add(
                    ("in" if a in inside else "source", a, c.get("FROMFIELD")))
            for t in root.iter("TARGET"):
                for f in t.iter("TARGETFIELD") if t.get("NAME") in ends else ():
                    found = {(o, n) for kind, o, n in reach(("target", t.get("NAME"), f.get("NAME")), steps) if kind == "source"}
                    lineage |= {(doc["doc_id"], m.get("NAME"), t.get("NAME"), f.get("NAME"), *s) for s in found & sources or {(None, None)}}
    return inputs, lineage


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_flows_equal_a_walk(spark, scale, request):
    folder = request.getfixturevalue(scale)
    inputs, lineage = walk(read_table(spark, folder, "mapping_flows").collect())
    found = [tuple(r) for r in mapping_flow.run_mapping_expression_inputs(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == inputs and inputs
    found = [tuple(r) for r in mapping_flow.run_mapping_lineage(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == lineage and lineage


def document(transformations, connectors):
    """A document whose table T is both a source and a target."""
    fields = lambda tag: "".join(f'<{tag} NAME="{n}"/>' for n in ("A", "B"))
    ports = lambda t: "".join(f'<TRANSFORMFIELD NAME="{n}" PORTTYPE="{p}" EXPRESSION="{e}"/>' for n, p, e in t)
    inner = "".join(f'<TRANSFORMATION NAME="{n}" TYPE="Expression">{ports(t)}</TRANSFORMATION>' for n, t in transformations.items())
    links = "".join('<CONNECTOR FROMINSTANCE="{}" FROMFIELD="{}" TOINSTANCE="{}" TOFIELD="{}"/>'.format(*c) for c in connectors)
    return (f'<POWERMART><REPOSITORY><FOLDER><SOURCE NAME="T">{fields("SOURCEFIELD")}</SOURCE><TARGET NAME="T">{fields("TARGETFIELD")}</TARGET>'
            f'<MAPPING NAME="m">{links}{inner}</MAPPING></FOLDER><FOLDER/></REPOSITORY></POWERMART>')
