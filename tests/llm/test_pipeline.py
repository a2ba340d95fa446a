"""Which documents the whole pipeline packs.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone garden window letter market engine forest candle bridge paper silver winter button meadow basket".split()


def prose(seed: int, n: int = 60) -> list[str]:
    rnd = random.Random(seed)
    return [f"{rnd.choice(WORDS)}{rnd.choice(WORDS)}" for _ in range(n)]


def test_documents_that_remain(spark, tmp_path):
    """Clean documents stay whole, of copies one; texts without letters and toxic ones go."""
    docs = [(i, " ".join(prose(i)) + (" grumblefish" if i % 4 == 0 else "")) for i in range(80)]
    labels = [(i, int(i % 4 == 0)) for i in range(80)]
    shared = prose(500)
    docs += [(100, " ".join(shared)), (101, " ".join(shared)), (102, " ".join([*shared, "ending"])), (103, None), (104, "12 34 !?"),
             (105, " ".join([*prose(501), "Grumblefish"])), (106, " ".join(prose(502, 9000))), (106, " ".join(prose(503)))]
    spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, toxic) for i, toxic in labels],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {r["doc_id"] for r in pieces}
    assert packed - {100, 101, 102} == {i for i in range(80) if i % 4} | {106}
    # Equal texts leave the larger id, near ones the smaller id of the rest.
    assert packed & {100, 101, 102} == {101}
    # Both documents with the id 106 stay, and the long one is cut into full pieces.
    assert sum(r["doc_id"] == 106 and r["piece"] == 0 for r in pieces) == 2 and max(r["length"] for r in pieces) == 2048
