"""Benchmark passages against a search of every window, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from ordermart.llm.decontamination import find_benchmark, remove_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(text, items, width=10):
    words, hit, met = _words(text), set(), set()
    for item, passage in items:
        whole = _words(passage)
        for i in range(max(1, len(whole) - width + 1) if whole else 0):
            gram = whole[i:i + width]
            for k in range(len(words) - len(gram) + 1):
                if words[k:k + len(gram)] == gram:
                    hit.update(range(k, k + len(gram)))
                    met |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(met)


def _tables():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(["Der", "é7", "And", "x", "été", "no"], k=n))
    items = [(i, text(n)) for i, n in enumerate([25, 12, 10, 40, 9, 15])] + [(10, "only three words"), (None, "a passage without any id"), (11, None), (12, "?!")]
    items += [items[0], (2, text(14)), (13, items[1][1])]
    docs = [items[0][1].upper(), "Start, " + items[1][1].replace(" ", "-\n") + " end " + items[2][1], None, "", "only three, Words! and only three words",
            "a passage without any id", " ".join(items[3][1].split()[:9]), items[4][1] * 2, text(300)]
    docs += [items[3][1] + " " + items[5][1], docs[0]]
    return items, list(enumerate(docs))


@pytest.mark.parametrize("block_bytes", [64 << 20, 600])
def test_hits_equal_a_search_of_every_window(spark, block_bytes):
    items, docs = _tables()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string")
    found = find_benchmark(rows, benchmark, block_bytes=block_bytes)
    assert found.columns == ["doc_id", "text", "items", "found"]
    got = {r.doc_id: r.found for r in found.collect()}
    for i, text in docs:
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == _expected(text, items), text
        raw = (text or "").encode()
        assert sum(len(_words(raw[s.start:s.end].decode())) for s in got[i].spans) == got[i].n_hit


def test_spans_or_documents_go(spark):
    items, docs = _tables()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, doc string")
    cut = remove_benchmark(rows, benchmark)
    assert cut.columns == rows.columns
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1].split() == ["Start,", "end"] and texts[2] is None and texts[4] == "! and "
    kept = {r.doc_id for r in remove_benchmark(rows, benchmark, whole_documents=True).collect()}
    assert kept == {i for i, t in docs if _expected(t, items)[1] == 0}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert find_benchmark(rows, benchmark).first().found.n_hit == 0
    assert find_benchmark(rows.where("false"), benchmark).count() == 0
