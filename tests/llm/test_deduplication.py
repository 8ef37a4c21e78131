"""Deduplication operators against brute force on small, made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeats, drop_copies
from ordermart.llm import embedding_dedup
from ordermart.llm.simhash import drop_near_duplicates, simhash_groups
from ordermart.llm.suffix_dedup import remove_repeats, repeat_digests


def _components(ids, linked):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}é" for _ in range(n)]


def _texts():
    shared = " ".join(_words(1, 80))
    texts = ["a " + shared + " b", " ".join(_words(2, 60)) + shared[100:500], shared, shared, None, "", " ", "Ab aB", "x" * 700,
             " ".join(_words(3, 3000)), " ".join(_words(3, 1500) + ["changed"] + _words(3, 3000)[1501:])]
    for i in range(30):  # near copies, one word changed each
        words = _words(4, 120)
        words[i * 3] = "other"
        texts.append(" ".join(words))
    return list(enumerate(texts))


def _expected_repeats(rows, length):
    raws = {i: (t or "").encode() for i, t in rows}
    seen = Counter(r[k:k + length] for r in raws.values() for k in range(len(r) - length + 1))
    out = {}
    for i, raw in raws.items():
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - length + 1):
            if seen[raw[k:k + length]] > 1:
                gone[k:k + length] = True
        rest = bytes(np.frombuffer(raw, np.uint8)[~gone[:len(raw)]])
        out[i] = (len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest())
    return out


def test_repeated_strings_are_removed_exactly(spark):
    docs = spark.createDataFrame(_texts(), "doc_id long, text string")
    for length, crowded in ((200, 8_000), (200, 3), (60, 8_000)):
        got = {r[0]: tuple(r)[1:] for r in repeat_digests(docs, length, crowded).collect()}
        assert got == _expected_repeats(_texts(), length)


def test_removal_keeps_columns_nulls_and_whole_characters(spark):
    # Both texts share 2-byte characters; the borders fall inside neighbours that begin alike.
    rows = [(1, "é" * 120 + "à", "s"), (2, "é" * 120 + "b", None), (None, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((tuple(r) for r in remove_repeats(docs).collect()), key=str)
    assert got == sorted([(1, "à", "s"), (2, "b", None), (None, None, "s")], key=str)
    assert repeat_digests(docs.limit(0)).count() == 0


def _simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rows = _texts()
    prints = {i: _simhash(t) for i, t in rows}
    ids = list(prints)
    linked = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = _components(ids, linked)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for crowded in (4_000, 1):
        got = simhash_groups(docs, crowded=crowded).collect()
        assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
        assert {r.doc_id: r.component_id for r in got} == expected
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == set(expected.values())
    assert simhash_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whole(spark):
    long = [" ".join(f"{name}{i}" for i in range(80)) for name in ("oak", "elm", "fir", "ash")]
    rows = [(1, long[0], "x")] * 3 + [(None, long[1], "x")] * 2 + [(None, long[2], "y"), (7, long[2], "y"), (7, long[3], "y"), (9, long[3], "y")]
    docs = spark.createDataFrame(rows + [(None, None, None)] * 2, "doc_id long, text string, source string")
    expected = [(1, long[0], "x"), (7, long[2], "y"), (7, long[3], "y"), (None, None, None), (None, long[1], "x")]
    kept = drop_copies(spark, docs, "")
    for got in (kept, cut_repeats(spark, kept, "")):
        assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_vector_groups_match_all_pairs(spark, monkeypatch):
    for name, value in (("CELL_VECTORS", 20), ("BLOCK_VECTORS", 15), ("SLICE_VECTORS", 7)):
        monkeypatch.setattr(embedding_dedup, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8))
    vectors = [(centres[i % 40] + rng.normal(size=8) * 0.12).tolist() for i in range(200)] + [[1.0] + [0.0] * 7] * 3
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = _components(range(203), np.argwhere(near).tolist())
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.embedding_groups(table).collect()}
    assert len(got) == 208
    for i in range(203):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), expected[i], expected[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(203, 208))
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    # Two nearly equal vectors of each of 1,100 lengths.
    vector = F.concat(F.array(1 + F.col("id") % 2 * 0.01), F.array_repeat(F.lit(1.0), (F.col("id") / 2).cast("int")))
    table = spark.range(2_200).select(F.col("id").alias("vec_id"), vector.alias("embedding"))
    got = embedding_dedup.embedding_groups(table).where("vec_id >= 2").collect()
    assert len(got) == 2_198 and all((r.n_links, r.component_id) == (1, r.vec_id // 2 * 2) for r in got)
