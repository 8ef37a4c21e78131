"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ordermart.llm import spelling


def _apart_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def _expected(texts):
    counts = Counter(w for t in texts if t for w in "".join(
        c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in t).translate(
        {i: i + 32 for i in range(65, 91)}).split())
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if _apart_by_one(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best is not None and words[best] >= 2 * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def _texts():
    rng = random.Random(5)
    parts = ["an", "te", "ro", "mi", "éz", "s", "k"]
    words = ["".join(rng.choices(parts, k=rng.randint(2, 6))) for _ in range(400)]
    words += ["a" * n for n in (5, 6, 7, 30, 31, 400)] + ["Ångström", "ångström", "ANGSTROM"]
    words += [w[:k] + c + w[k:] for w in ("verylongwordthatgoesonandonandonandon",) for k in (0, 9, 18, 36, 37) for c in ("x", "")]
    for w in words[:100]:
        k = rng.randrange(len(w))
        words += [w[:k] + w[k + 1:], w[:k] + "q" + w[k:], w[:k] + "q" + w[k + 1:]]
    texts = [" ".join(w for w in words for _ in range(rng.randrange(5)))  for _ in range(6)]
    return [*texts, texts[0], None, "", "12 - ?", "Tail\nwords,words;words"]


@pytest.mark.parametrize("rare_gram", [0, 5, spelling.RARE_GRAM])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, rare_gram):
    monkeypatch.setattr(spelling, "RARE_GRAM", rare_gram)
    texts = _texts()
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(rows).collect()}
    assert found == _expected(texts)


def test_no_words(spark):
    rows = spark.createDataFrame([(None,), ("",), ("rare words once",)], "text string")
    assert spelling.spelling_forms(rows).count() == 0
    assert spelling.spelling_forms(rows.where("false")).count() == 0
