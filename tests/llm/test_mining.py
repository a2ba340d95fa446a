"""Hard negatives, quality rules and phrases against brute force, on made-up rows with
nulls, empty and long texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives, phrases, quality_rules
from ledgerloom.sources.tables import read_table

VECTORS = "id long, label long, vector array<float>, planes string, g int"


def mine_one_by_one(rows, is_anchor):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    usable = list({r[0]: r for r in usable}.values())
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for anchor, label, v in usable:
        if is_anchor(anchor):
            scored = sorted((-dot(v, w), i, other) for i, other, w in usable if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
                found |= {(anchor, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fits)}
    return found


@pytest.mark.parametrize("scale", [0.1, 300.0])
def test_hard_negatives(spark, tmp_path, monkeypatch, scale):
    """In several groups and slices; large components need more bits."""
    monkeypatch.setattr(hard_negatives, "CANDIDATE_STEP", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    draw = random.Random(3)
    base = [[draw.gauss(0, 1) for _ in range(11)] for _ in range(6)]
    rows = [(i, draw.randrange(3), [scale * round(b + draw.gauss(0, 0.4), 1) for b in base[i % 6]]) for i in range(400)]
    rows += [(1000, 1, rows[10][2]), (1010, 1, rows[10][2]), (1011, 2, rows[10][2]), (None, 1, base[0]), (1020, None, base[0]),
             (1030, 1, None), (1040, 1, [None] + base[0][1:]), (1050, 1, [math.nan] + base[0][1:]), (1060, 1, [math.inf]), (1070, 1, []),
             (1080, 2, base[1][:3])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:20]], VECTORS)
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0, str(tmp_path / "a")).collect()
    expected = mine_one_by_one(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True), str(tmp_path / "b")).count() == 0


def test_scores_from_subset_sums():
    numbers = np.random.default_rng(1).integers(-256, 256, (50, 19))
    sums = hard_negatives.subset_sums(numbers[:7])
    assert (hard_negatives.score(sums, hard_negatives.pack_planes(numbers, 10)) == numbers @ numbers[:7].T).all()


def measure_by_hand(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_measurements_and_policies(spark, tmp_path):
    draw = random.Random(5)
    common = " ".join(f"word{i}" for i in range(12))
    texts = [None, "", " \n\t", "a", common, f"{common}\n{common} x\n{common}\n\n{common}", "same " * 5000, "日本 😀 é́ # <b>", "a\x1cb\x0bc d|e",
             *[" ".join(draw.choice("ab") for _ in range(draw.randrange(60))) for _ in range(60)], *["\n".join(draw.choices(["x y", "x", " "], k=9)) for _ in range(9)]]
    rows = spark.createDataFrame([(i, t, "r", "l") for i, t in enumerate(texts)] + [(None, common, "r", "l")] * 2,
                                 "doc_id long, text string, row string, lines string")
    ledger = quality_rules.write_ledger(rows, str(tmp_path / "ledger"))
    found = ledger.collect()
    assert len(found) == len(texts) + 2 and {(r["row"], r["lines"]) for r in found} == {("r", "l")}
    for r in found:
        expected = measure_by_hand(common if r["doc_id"] is None else texts[r["doc_id"]])
        assert tuple(r[c] for c in MEASURES) == expected, r
        few, repeated = expected[0] < 20, 100 * expected[4] > 30 * expected[0]
        assert (r["failures"] & 1, r["failures"] >> 1 & 1) == (few, repeated)
    policy = ("few_words", "symbols", "repeated_lines")
    bits = [r["failures"] & quality_rules.mask(policy) for r in found]
    ablation = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablate(ledger, policy).collect()}
    assert ablation == {p: (sum(bool(b & quality_rules.mask((p,))) for b in bits), bits.count(quality_rules.mask((p,)))) for p in policy}
    assert ledger.filter(quality_rules.fails(policy)).count() == sum(map(bool, bits))
    assert quality_rules.ablate(quality_rules.write_ledger(rows.limit(0), str(tmp_path / "none")), policy).first()["n_failed"] == 0


def mine_by_hand(rows, longest, at_least, top):
    counts = {}
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            mine.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        inner = {p[i:j]: 0 for p in kept for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        for p, a in kept.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(inner[p[i:j]], a)
        scored = []
        for p, a in kept.items():
            if 100 * inner.get(p, 0) < 50 * a or p not in inner:
                s, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])}
    return out


@pytest.mark.parametrize("longest,busy", [(3, 1 << 13), (4, 50)])
def test_phrases(spark, tmp_path, monkeypatch, longest, busy):
    """With busy tiles counted in tables and without."""
    monkeypatch.setattr(phrases, "BUSY", busy)
    monkeypatch.setattr(phrases, "PIECE_BYTES", 2000)
    draw = random.Random(2)
    vocabulary = ["The", "of", "New", "York", "é", "日本", "a-b", "x\x00y", "\x1c", "I"] + [f"w{i}" for i in range(40)]
    text = lambda n: "".join(draw.choice(vocabulary[:10] if draw.random() < 0.7 else vocabulary) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "?"]) for _ in range(n))
    rows = [(draw.choice(["en", "de", None]), text(draw.randrange(80))) for _ in range(1200)] + [
        ("en", None), ("en", ""), ("fr", None), ("en", "new york " * 2000), ("und", "New York"), ("en", "york"), ("en", "new")] + [("de", "of the")] * 12
    table = spark.createDataFrame([(lang, t, "p", 1) for lang, t in rows], "lang string, text string, phrase string, n int")
    found = phrases.mine_phrases(table, str(tmp_path / "a"), longest=longest, top=150).collect()
    expected = mine_by_hand(rows, longest, 10, 150)
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected
    assert phrases.mine_phrases(table.limit(0), str(tmp_path / "b")).count() == 0


def test_rare_phrases_are_told_apart_early(spark, tmp_path):
    """Only phrases that may be frequent are spelled out and shuffled, though all words are frequent."""
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["new york", "of", *(f"w{i}" for i in range(60))]) for _ in range(30)) for _ in range(500)]
    table = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    found, width = phrases.frequent_filter(table, str(tmp_path), 3, 10)
    langs, words = pa.array(["en"] * len(texts)), phrases.split_words(pa.array(texts))
    for length, (_, hashes) in enumerate(phrases.hash_phrases(langs, *words, 3), 1):
        by_hand = Counter(tuple(w[i:i + length]) for w in map(str.split, texts) for i in range(len(w) - length + 1))
        hashes, counts = np.unique(hashes, return_counts=True)
        assert sorted(counts) == sorted(by_hand.values())
        passes = np.all([phrases.has_bit(found, at) for at in phrases.filter_places(hashes, width)], axis=0)
        assert passes[counts >= 10].all() and passes[counts < 10].sum() <= 0.05 * len(counts)


def test_phrases_of_the_documents(spark, small):
    rows = [(r["lang"], r["text"]) for r in read_table(spark, small, "documents").select("lang", "text").collect()]
    assert {tuple(r) for r in phrases.run_mine_phrases(spark, small).collect()} == mine_by_hand(rows, 3, 10, 2000)
