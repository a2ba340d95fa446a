"""The text operators on small made-up tables with nulls, empty and long texts, repeated
rows, missing keys and extra columns, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm import (batches, byte_bpe, exact_dedup, language_id, lattice_score, licences, near_texts,
                            near_vectors, packing, sharding, toxicity)
from ledgerloom.operators import components
from ledgerloom.sources.tables import read_table
from tests.compare import assert_same, duck

SCHEMA = "doc_id long, text string, lang string, digest string, row string, _key string, n int"
WORDS = "the of and to in that was for on are with as his they be at one have this from".split()


def sentence(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n))


def table(spark, rows):
    """Rows of (doc_id, text), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", "y", "z", 1) for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, "   "), (4, "same"), (5, "same"), (5, "same"), (None, "same"), (None, None), (7, "Same"),
       (8, "word " * 30_000), (9, "=" * 5_000), (10, "é́ \x1c 日本 😀\n\tend")]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 400])
def test_equal_texts(spark, odd_rows, tmp_path, table_bytes):
    """Also with a table so small that most texts spill to further levels."""
    found = exact_dedup.group_equal_texts(odd_rows, str(tmp_path / "t"), table_bytes=table_bytes).collect()
    assert len(found) == len(ODD)
    groups = {}
    for key, text in ODD:
        groups.setdefault(text or "", []).append(key)
    for text, keys in groups.items():
        own = [r for r in found if r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()]
        best = max((k for k in keys if k is not None), default=None)
        assert sorted(r["doc_id"] or 0 for r in own) == sorted(k or 0 for k in keys)
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(best, len(keys))}
        assert [r["doc_id"] for r in own if r["kept"]] == [best]


def test_equal_texts_match_sql(spark, medium):
    assert_same(exact_dedup.run_group_equal_texts(spark, medium), duck(medium), exact_dedup.EQUAL_TEXTS_SQL)


def test_kept_rows_appear_once(spark, odd_rows, tmp_path):
    groups = exact_dedup.group_equal_texts(odd_rows, str(tmp_path / "t"))
    kept = batches.keep_rows(odd_rows, groups.where("kept"))
    assert kept.columns == odd_rows.columns
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter({t or "" for _, t in ODD})


def test_empty_tables(spark, empty, tmp_path):
    assert exact_dedup.group_equal_texts(empty, str(tmp_path / "a")).count() == 0
    assert near_texts.group_near_texts(empty, str(tmp_path / "b")).count() == 0
    assert sharding.shard_rows(empty.select("doc_id"), ["doc_id"], str(tmp_path / "c")).count() == 0
    pieces = packing.token_pieces(empty, byte_bpe.tokenizer_file(packing.TOKENIZER))
    assert packing.pack_pieces(pieces, str(tmp_path / "d")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.link_near_vectors(vectors, str(tmp_path / "e")).count() == 0
    assert language_id.with_language(empty, language_id.train_language_model(empty)).count() == 0
    labelled = empty.withColumn("toxic", empty["n"])
    assert toxicity.with_toxicity(empty, toxicity.train_toxicity_model(labelled)).count() == 0
    ranks = byte_bpe.tokenizer_file(byte_bpe.RANK_FILE)
    assert lattice_score.score_documents(empty, empty, ranks, str(tmp_path / "f")).count() == 0
    files = spark.createDataFrame([], "doc_id long, path string, text string")
    assert licences.scan_licences(files, str(tmp_path / "g")).count() == 0


def test_permutation_is_a_bijection():
    for total in (1, 2, 3, 24, 1000, 4097):
        assert sorted(sharding.permute(np.arange(total), total, seed=5)) == list(range(total))


def test_shards_are_even_and_computable(spark, odd_rows, tmp_path):
    found = sharding.shard_rows(odd_rows.select("doc_id"), ["doc_id"], str(tmp_path / "s"), shards=5, seed=3).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == len(ODD) and max(sizes.values()) - min(sizes.values()) <= 1
    for r in found:
        assert (r["shard"], r["slot"]) == sharding.shard_and_slot(r["row_number"], len(ODD), 5, 3)
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_byte_bpe_equals_tiktoken(spark, odd_rows):
    raw = byte_bpe.tokenizer_file(byte_bpe.RANK_FILE)
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(raw), special_tokens={})
    apart = byte_bpe.with_decoded_bytes(byte_bpe.with_token_ids(odd_rows, raw), raw)
    together = byte_bpe.with_round_trip(odd_rows, raw)
    assert together.columns == apart.columns
    for r in apart.collect() + together.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == theirs.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_appends_and_edits_equal_a_fresh_encoding():
    encoder = byte_bpe.text_encoder(byte_bpe.tokenizer_file(byte_bpe.RANK_FILE)).encoder
    rnd = random.Random(1)
    for _ in range(50):
        data = "".join(rnd.choice(["a", "b", "th", "e", "aa", "==", "tion"]) for _ in range(150)).encode()
        last = encoder.extend(data, encoder.extend(data[:70], [-1]))
        assert encoder.tokens_of(last) == encoder.merge(data)
        start = rnd.randrange(len(data))
        edited, new = encoder.edit(data, last, start, min(len(data), start + rnd.randrange(5)), rnd.choice([b"", b"a", b"the"]))
        assert encoder.tokens_of(new) == encoder.merge(edited)


def test_packing(spark, odd_rows, tmp_path):
    definition = byte_bpe.tokenizer_file(packing.TOKENIZER)
    packed = packing.pack_pieces(packing.token_pieces(odd_rows, definition, with_ids=True), str(tmp_path / "p"))
    rows = packed.collect()
    used = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]] and len(r["ids"]) == 4 * r["length"]
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= packing.CAPACITY and len(used) == -(-sum(used.values()) // packing.CAPACITY)
    sequences = packing.join_sequences(packed).collect()
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in sequences} == dict(used)


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_stays_near_the_bound(seed):
    rnd = np.random.default_rng(seed)
    lengths = np.minimum(rnd.lognormal(6, 1, 20_000).astype(int) + 1, packing.CAPACITY)
    histogram = np.bincount(lengths, minlength=packing.CAPACITY + 1)
    plan = packing.plan_sequences(histogram)
    filled = Counter()
    ends = np.append(plan[1:, 1], 0)
    last = np.append(plan[1:, 0] != plan[:-1, 0], True)
    for (length, first, sequence, offset), end in zip(plan.tolist(), np.where(last, histogram[plan[:, 0]], ends).tolist()):
        for k in range(end - first):
            filled[sequence + k] += length
    assert sum(filled.values()) == lengths.sum() and max(filled.values()) <= packing.CAPACITY
    assert len(filled) <= 1.01 * lengths.sum() / packing.CAPACITY + 1


def test_near_texts_equal_brute_force(spark, tmp_path):
    rows = list(ODD)
    for seed in range(12):  # families of near copies, each with a few words replaced
        words = sentence(seed, 60).split()
        for k in range(6):
            own = list(words)
            for at in range(k):
                own[(7 * at * seed + at) % 60] = f"new{k}"
            rows.append((100 + 10 * seed + k, " ".join(own)))
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for _, t in rows]
    near = lambda a, b: bool(a) and bool(b) and 10 * len(a & b) >= 8 * len(a | b)
    links = [[j for j in range(len(rows)) if j != i and near(sets[i], sets[j])] for i in range(len(rows))]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    expected = Counter()
    for i, (key, _) in enumerate(rows):
        keys = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None] if sets[i] else [key]
        expected[key, min(keys, default=None, key=lambda k: k or 0), len(links[i])] += 1
    found = near_texts.group_near_texts(table(spark, rows), str(tmp_path / "n"), block=16).collect()
    assert Counter((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == expected


def test_near_vectors_equal_brute_force(spark, tmp_path):
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rnd.normal(size=16) * 0.15 * (i % 4)).tolist(), i % 3) for i in range(600)]
    rows += [(900 + i, rows[0][1], 0) for i in range(5)]
    rows += [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [math.nan] * 16, 0), (1003, [None] * 16, 0), (1004, rows[0][1], None),
             (1005, [1.0], 0), (1006, [], 0)]
    found = near_vectors.link_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), str(tmp_path / "v"), interval=50).collect()
    units = [near_vectors.unit_vector(v) for _, v, _ in rows]
    links = [[j for j, other in enumerate(units) if j != i and u is not None and other is not None and len(u) == len(other)
              and rows[i][2] is not None and rows[i][2] == rows[j][2] and u @ other >= 0.93] for i, u in enumerate(units)]
    group = [r[0] for r in rows]
    for _ in range(30):
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        r[0]: (len(links[i]), group[i], group[i] == r[0]) for i, r in enumerate(rows)}


def test_components_of_a_long_path(spark, tmp_path):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (200, 200)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges, str(tmp_path / "c")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_languages_on_held_out_documents(spark, medium):
    truth = {r["doc_id"]: r["lang"] for r in read_table(spark, medium, "documents").select("doc_id", "lang").collect()}
    held = [r for r in language_id.run_identify_languages(spark, medium).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.98 * len(held)


def test_texts_without_letters_have_no_language(spark, odd_rows):
    model = language_id.train_language_model(odd_rows)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.with_language(odd_rows, model).collect()}
    assert [found[k] for k in (1, 2, 3, 9)] == ["und"] * 4 and found[7] == "en"


def test_unlabelled_documents_stay(spark, odd_rows):
    """Without any label, the same documents stay as with labels."""
    unlabelled = odd_rows.withColumn("lang", F.lit(None).cast("string"))
    kept, expected = (sorted((r["doc_id"] or 0, r["text"]) for r in language_id.keep_identified(spark, docs, "").collect())
                      for docs in (unlabelled, odd_rows))
    assert kept == expected == sorted((k or 0, text) for k, text in ODD if text and any(map(str.isalpha, text)))


def test_toxicity_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    toxic = {r["doc_id"]: r["toxic"] for r in read_table(spark, base, "labels").collect()}
    held = [r for r in toxicity.run_score_toxicity(spark, base).collect() if r["held_out"] and r["doc_id"] in toxic]
    hits = sum(r["predicted"] and toxic[r["doc_id"]] for r in held)
    assert hits >= 0.85 * sum(toxic[r["doc_id"]] for r in held) and hits >= 0.95 * sum(r["predicted"] for r in held)


def test_toxicity_of_odd_texts(spark, odd_rows, empty):
    """Hits are counted as a plain loop over the words counts them; every row comes back once."""
    rows = [(i, f"{sentence(i, 9)} {'grumblefish' if i % 4 == 0 else 'meadow'}", int(i % 4 == 0) if i % 3 else None) for i in range(90)]
    model = toxicity.train_toxicity_model(spark.createDataFrame([*rows, (90, None, 1), (91, "", None)], "doc_id long, text string, toxic int"))
    texts = {"a grumblefish": True, "plain meadow": False, "": False, None: False, "word " * 50_000 + "Grumblefish": True}
    assert {t: model.score(t) >= toxicity.THRESHOLD for t in texts} == texts
    for text in texts:
        words = {w.lower() for w in (text or "").split()}
        expected = [min(3, sum(w == v or (v[-1] == "*" and w.startswith(v[:-1]) and len(w) >= len(v)) for w in words)) for v in model.voters]
        assert model.hits(text).tolist() == expected
    found = toxicity.with_toxicity(odd_rows, model).collect()
    assert len(found) == len(ODD) and len({r["score"] for r in found}) == 1 and toxicity.with_toxicity(empty, model).count() == 0


def test_word_scores(spark, odd_rows, tmp_path):
    """The baseline by hand, with a head so small that most words come from the join."""
    ranks = byte_bpe.tokenizer_file(byte_bpe.RANK_FILE)
    found = lattice_score.score_documents(odd_rows, odd_rows, ranks, str(tmp_path / "w"), head_words=2).collect()
    split = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(w for _, text in ODD for w in split(text))
    total, distinct = sum(counts.values()), len(counts)
    base = lambda text: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in split(text))
    expected = sorted((len(split(t)), round(base(t), 4)) for _, t in ODD)
    assert sorted((r["n_tokens"], round(r["base_score"], 4)) for r in found) == expected
    assert all(r["n_known"] == r["n_tokens"] and math.isfinite(r["score"]) and r["score"] < 0 for r in found)


def test_rare_words_choose_the_language(spark, tmp_path):
    """Scores do not depend on how many words count as frequent."""
    rows = [(k, f"the{k % 7} of{k % 5} and{k % 3}", "en") for k in range(60)] + [(k, f"der{k % 7} und{k % 5} von{k % 3}", "de") for k in range(60, 80)]
    docs = spark.createDataFrame([*rows, (99, "der1 und2 von0 unseen", None)], "doc_id long, text string, lang string")
    ranks = byte_bpe.tokenizer_file(byte_bpe.RANK_FILE)
    few, all_words = ({r["doc_id"]: r["score"] for r in lattice_score.score_documents(
        docs, docs.where("doc_id < 99"), ranks, str(tmp_path / str(head)), head_words=head).collect()} for head in (1, 1000))
    assert few == pytest.approx(all_words)


def test_lattice_sums_all_segmentations():
    """In two languages, also with a piece longer than most words."""
    long = b"ab" * 12
    lattice = lattice_score.PieceLattice({b"a": (0.2, 0.1), b"b": (0.1, 0.4), b"ab": (0.3, 0.01), b"ba": (0.05, 0.02), long: (0.9, 0.9)}, end=(0.5, 0.1))
    for k, (a, b, ab, ba, end) in enumerate([(0.2, 0.1, 0.3, 0.05, 0.5), (0.1, 0.4, 0.01, 0.02, 0.1)]):
        assert lattice.forward(b"aba")[k] == pytest.approx(math.log10((a * b * a + ab * a + a * ba) * end))
        assert lattice.forward(b"a" * 2000)[k] == pytest.approx(2000 * math.log10(a) + math.log10(end))
        assert lattice.forward(long)[k] > math.log10(0.9 * end)


def test_words_encoded_together_keep_their_ids(odd_rows):
    """Also with the separator inside words; against the tokenizer on whole texts."""
    tokenizer = packing.WordTokenizer(byte_bpe.tokenizer_file(packing.TOKENIZER))
    texts = [t or "" for _, t in ODD] + ["a|b | c||d \uff5c e'll 12 \u0301x", sentence(1, 1500), "naïve Ünï-code's"]
    single = [np.array(tokenizer.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert tokenizer.encode(texts) == single


def test_samples_of_very_large_tables_are_not_empty(spark, monkeypatch):
    rows = spark.range(100_000).withColumn("lang", F.when(F.col("id") % 1000 == 0, "rare").otherwise("common"))
    assert 700 < batches.bounded_sample(rows, "id", 1000).count() < 1300
    by_lang = {r[0]: r[1] for r in batches.bounded_sample(rows, "id", 1000, group="lang").groupBy("lang").count().collect()}
    assert by_lang["rare"] == 100 and 350 < by_lang["common"] < 650
    # As if the table had 10^12 rows: one in a million of them must still be drawn.
    monkeypatch.setattr(type(rows), "count", lambda self: 10**12)
    drawn = batches.bounded_sample(spark.range(5_000_000), "id", 10**6)
    monkeypatch.undo()
    assert 0 < drawn.count() < 30


def test_filters_keep_columns_with_clashing_names(spark, tmp_path, small):
    names = ["_key", "_digest", "_copy", "_lang", "_score", "_toxicity", "_found"]
    docs = spark.createDataFrame([(i, t, "en", *[f"{i}{n}" for n in names]) for i, t in ((1, "plain words here"), (2, None), (3, "\u00bd \u00b2"), (4, "more words"))],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    kept = exact_dedup.group_equal_texts(docs, str(tmp_path / "e")).where("kept")
    for found, ids in ((batches.keep_rows(docs, kept), [1, 2, 3, 4]), (language_id.keep_identified(spark, docs, small), [1, 4]),
                       (toxicity.keep_civil(spark, docs, small), [1, 2, 3, 4])):
        found = sorted(found.collect())
        assert [r["doc_id"] for r in found] == ids and all(r[n] == f"{r['doc_id']}{n}" for r in found for n in names)


def test_vectors_with_repeated_and_missing_ids(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0, [1.0, 0.0]), (1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.01]), (None, 0, [1.0, 0.0]), (3, 0, [0.0, 1.0])],
                                 "vec_id long, label int, embedding array<float>")
    found = near_vectors.link_near_vectors(rows, str(tmp_path / "v")).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in found) == [(0, 0, None), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]


def test_licences(spark, tmp_path):
    # A made-up file tree; the notices are standard ones.
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "no notice"), (3, "a/b/COPYING.txt",
             "This work is licensed under the GNU General Public License, version 3."), (4, "a/y.txt", None),
             (5, "a/z.txt", "text\nLicensed under CC BY-NC 4.0.\ntext"), (6, "other/x.txt", "x"), (7, None, "x"),
             (8, "a/w.txt", "his driving licence was lost")]
    found = {r["doc_id"]: (r["licence"], r["origin"], r["licence_path"]) for r in licences.scan_licences(
        spark.createDataFrame(files, "doc_id long, path string, text string"), str(tmp_path / "l")).collect()}
    assert found == {
        1: ("MIT", "own", "a/LICENSE"), 2: ("GPL-3.0", "inherited", "a/b/COPYING.txt"), 3: ("GPL-3.0", "own", "a/b/COPYING.txt"),
        4: ("MIT", "inherited", "a/LICENSE"), 5: ("CC-BY-NC-4.0", "own", "a/z.txt"), 6: (None, None, None), 7: (None, None, None),
        8: ("MIT", "inherited", "a/LICENSE")}


def test_full_licence_files(spark, tmp_path):
    """Each full text is found under its own name, also rewrapped and with a copyright
    line, and files below inherit it."""
    texts = licences.licence_texts()
    files = [(k, f"{k}/LICENSE", "Copyright 2020 A. Person\n\n" + " ".join(text.split()).replace(". ", ".\n"))
             for k, (_, text) in enumerate(texts)]
    below = [(k + 1000, f"{k}/src/a.txt", "no notice") for k in range(len(texts))]
    found = {r["doc_id"]: r["licence"] for r in licences.scan_licences(
        spark.createDataFrame(files + below, "doc_id long, path string, text string"), str(tmp_path / "l")).collect()}
    names = [name for name, _ in texts]
    assert {"GPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(names)
    assert [found[k] for k in range(len(texts))] == names
    assert [found[k + 1000] for k in range(len(texts))] == names


def test_wrapped_notices_and_tags(spark, tmp_path):
    """Files with a notice of their own do not inherit."""
    # Made-up source files with standard notices.
    mpl = ["This Source Code Form is subject to the terms of the Mozilla Public", "License, v. 2.0. If a copy of the MPL was not distributed with this",
           "file, You can obtain one at http://mozilla.org/MPL/2.0/."]
    gpl = ["This program is free software; you can redistribute it and/or", "modify it under the terms of the GNU General Public License",
           "as published by the Free Software Foundation; either version {}", "of the License, or (at your option) any later version."]
    two_clauses = dict(licences.licence_texts())["BSD-2-Clause"].splitlines()
    code = "\nimport os\nprint(os.name)\n" * 20
    cases = [("MPL-2.0", "/* " + "\n * ".join(mpl) + " */" + code), ("MPL-2.0", "# " + "\n# ".join(mpl) + code),
             ("MPL-2.0", "/* " + "\r\n   ".join(mpl) + " */" + code), ("MPL-2.0", "#!/bin/sh\n#\n# " + "\n# ".join(mpl) + code),
             ("GPL-2.0", "// Copyright 2020 A. Person\n//\n// " + "\n// ".join(gpl).format(2) + code),
             ("GPL-3.0", "// Copyright 2020 A. Person\n//\n// " + "\n// ".join(gpl).format(3) + code),
             ("GPL-3.0", "A tale.\n\nLicensed under the GNU General Public License,\nversion 3.\n\nThe end."),
             ("BSD-2-Clause", "".join(f"# {line}\n" for line in two_clauses) + code),
             ("CC0-1.0", "// Dedicated to the public\n// domain under CC0 1.0." + code),
             ("MIT", "// SPDX-License-Identifier: MIT" + code), ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */" + code),
             ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later" + code), ("EPL-2.0", "# SPDX-License-Identifier: EPL-2.0" + code),
             ("MIT OR Apache-2.0", "<!-- SPDX-License-Identifier: MIT OR Apache-2.0 -->" + code)]
    files = [(-1, "LICENSE", "Licensed under CC BY-NC 4.0.")] + [(k, f"src/{k}", text) for k, (_, text) in enumerate(cases)]
    found = {r["doc_id"]: (r["licence"], r["origin"]) for r in licences.scan_licences(
        spark.createDataFrame(files, "doc_id long, path string, text string"), str(tmp_path / "l")).collect()}
    assert [found[k] for k in range(len(cases))] == [(name, "own") for name, _ in cases]
