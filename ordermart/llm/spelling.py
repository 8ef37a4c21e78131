"""Groups spelling variants: words one letter apart, led by the most frequent form.

Near words are found through an index of grams of variable length. A gram that
occurs in few words is kept as it is; a frequent one is extended letter by
letter until it is rare, so the lists under the grams stay short however large
the vocabulary is. Each word, with a mark at either end, has one gram per
starting place, and which gram that is depends on the gram's own letters only.

One changed letter therefore affects just the grams that cover it. For every
place where a letter may differ, a word looks up the rarest gram that such a
change would leave alone. Its near words of the same length, one shorter or
one longer must hold that gram at a known place, so the lists are kept by gram,
place and length. Words met this way are compared in full, unless their sets
of letters already differ too much.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.session import materialize, scratch_scope

MIN_LETTERS = 5
MIN_COUNT = 3
# A form must be this many times as frequent as its variant.
FORM_RATIO = 2
# Grams have 2 to 8 letters, and never more than the shorter of two words, so that a change always leaves one alone.
SHORTEST_GRAM = 2
LONGEST_GRAM = 8
# Grams in more places than this are extended, and so are at most so many grams.
RARE_GRAM = 300
MOST_FREQUENT_GRAMS = 200_000
# Grams are taken from this many places at either end; only longer words have others.
END_PLACES = 12

_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def count_words(texts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of the column ``text`` that are long and frequent enough.

    Words are whole runs of letters up to U+00FF; only A to Z are lower-cased.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                found.update(_RUN.findall(text or ""))
            yield pd.DataFrame({"run": list(found), "n": list(found.values())}).astype({"run": object, "n": "int64"})
    runs = texts.select("text").mapInPandas(count, "run string, n long")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (runs.where(F.length("run") >= min_letters).groupBy(F.translate("run", upper, upper.lower()).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _places(length: int) -> list[int]:
    """Starting places of grams in a marked word of ``length`` symbols."""
    last = length - SHORTEST_GRAM + 1
    return list(range(last)) if last <= 2 * END_PLACES else [*range(END_PLACES), *range(last - END_PLACES, last)]


def _marked(word: str) -> str:
    return f"^{word}$"


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that occur in too many places to be looked up, with their counts.

    Longer grams are counted only where a shorter one was frequent. The limit
    rises with the vocabulary, so that the result, which every task gets, has a
    bounded number of grams.
    """
    frequent: dict[str, int] = {}
    limit = None
    for sizes in (range(SHORTEST_GRAM, 5), range(5, LONGEST_GRAM)):
        known = words.sparkSession.sparkContext.broadcast(set(frequent))

        def count(batches: Iterator[pd.DataFrame], sizes=sizes, known=known) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found: Counter[str] = Counter()
                for word in map(_marked, batch["word"]):
                    for at in _places(len(word)):
                        if sizes[0] == SHORTEST_GRAM or word[at:at + sizes[0] - 1] in known.value:
                            found.update([word[at:at + size] for size in sizes if at + size <= len(word)])
                yield pd.DataFrame({"gram": list(found), "n": list(found.values())}).astype({"gram": object, "n": "int64"})
        grams = materialize(words.select("word").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
        if limit is None:
            limit = max(RARE_GRAM, (grams.agg(F.sum("n")).first()[0] or 0) // MOST_FREQUENT_GRAMS)
        frequent |= dict(map(tuple, grams.where(F.col("n") > limit).collect()))
    return frequent


def _grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str, int]]:
    """(place, gram, count if frequent) of a marked word: from each place the shortest gram that is not frequent."""
    out = []
    for at in _places(len(word)):
        n = 0
        for end in range(at + SHORTEST_GRAM, min(at + longest, len(word)) + 1):
            n = frequent.get(word[at:end], 0)
            if not n:
                break
        out.append((at, word[at:end], n))
    return out


def _cost(gram: tuple[int, str, int]) -> tuple[int, int, int]:
    return gram[2], -len(gram[1]), gram[0]


def _lookups(word: str, grams: list[tuple[int, str, int]], longer: int) -> set[tuple[str, int, int]]:
    """(gram, place, length) under which all words are listed that a marked word becomes by one change.

    ``longer`` is 1 for an inserted letter, -1 for a deleted and 0 for a replaced one.
    """
    size, keys = len(word), set()
    before = [g for g in grams if g[0] < END_PLACES]
    after = [g for g in grams if size - SHORTEST_GRAM - g[0] < END_PLACES]
    best_after, rarest = {}, None  # from each place on, the rarest gram that starts there or later
    for g in reversed(after):
        rarest = g if rarest is None else min(rarest, g, key=_cost)
        best_after[g[0]] = rarest
    for changed in range(1, size - 1):
        left = min((g for g in before if g[0] + len(g[1]) <= changed), key=_cost, default=None)
        right = best_after.get(max(changed + 1, after[0][0]))
        if right is None or (left is not None and _cost(left) <= _cost(right)):
            keys.add((left[1], left[0], size + longer))
        else:
            keys.add((right[1], right[0] + longer, size + longer))
    return keys


def _letters(word: str) -> int:
    """A bit for each letter that occurs an odd number of times; one change turns two bits at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def _filed(word: str, frequent: dict[str, int], shortest: int) -> tuple[set, set]:
    """The (gram, place, length) under which a word is listed, and those under which it looks for near words."""
    marked, n = _marked(word), len(word)
    # Two words use grams up to the length of the shorter one.
    own, below = (_grams(marked, frequent, min(size, LONGEST_GRAM)) for size in (n, max(n - 1, SHORTEST_GRAM)))
    listed = {(gram, at, len(marked)) for grams in (own, below) for at, gram, _ in grams}
    asked = _lookups(marked, own, 0) | _lookups(marked, own, 1)
    return listed, asked | _lookups(marked, below, -1) if n > shortest else asked


def near_words(words: DataFrame, shortest: int = MIN_LETTERS) -> DataFrame:
    """(word, other, other_n): all pairs of words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct words of ``shortest`` letters or more and their
    counts n. Every pair comes in both directions.
    """
    sent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cut in range(0, len(batch), 2_000):
                part, rows = batch.iloc[cut:cut + 2_000], []
                for word, n in zip(part["word"], part["n"]):
                    letters = _letters(word)
                    for keys, asks in zip(_filed(word, sent.value, shortest), (False, True)):
                        rows += [(*key, word, letters, n, asks) for key in keys]
                yield pd.DataFrame(rows, columns=["gram", "place", "length", "word", "letters", "n", "asks"])
    filed = words.select("word", "n").mapInPandas(
        file, "gram string, place int, length int, word string, letters long, n long, asks boolean")
    filed = materialize(filed.select(F.xxhash64("gram", "place", "length").alias("key"), "word", "letters", "n", "asks"), "gram-lists")
    asking = filed.where("asks").select("key", "word", "letters")
    listed = filed.where("not asks").select("key", F.col("word").alias("other"), F.col("letters").alias("other_letters"),
                                            F.col("n").alias("other_n"))
    similar = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    # Equal words are 0 apart; -1 stands for more than one.
    return asking.join(listed, "key").where(similar & (F.levenshtein("word", "other", 1) == 1)).select("word", "other", "other_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): each word's form, followed to the last.

    Each step reaches twice as far as the one before. Forms at least double
    in frequency, so a handful of steps is enough for any corpus.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        moved = Observation()
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reached = materialize(reached.join(onward, "root", "left").observe(moved, F.count("_next").alias("n"))
                              .select("word", F.coalesce("_next", "root").alias("root")), "roots")
        if not moved.get["n"]:
            return reached


def spelling_forms(texts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word of the column ``text`` with its near words and the form it is a variant of.

    Returns word, form (the near word with the largest count, the first in
    code-point order among equals, if it is at least twice as frequent; else
    null), root (the last form reached from form to form; the word itself if it
    has none), n, n_near and form_n. Null and empty texts have no words; without
    words the result is empty. Other columns are ignored.
    """
    if min_letters < 3:
        raise ValueError("words of fewer than 3 letters have no gram that a change leaves alone")
    with scratch_scope(texts.sparkSession):
        words = materialize(count_words(texts, min_letters, min_count), "words")
        # A word has only so many near words as there are letters to change, so the set is small.
        best = near_words(words, min_letters).groupBy("word").agg(
            F.collect_set(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("near")).select(
            "word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("best"))
        found = materialize(words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(-F.col("best.rank") >= FORM_RATIO * F.col("n"), F.col("best")).alias("best"))
            .select("word", F.col("best.other").alias("form"), "n", "n_near", (-F.col("best.rank")).alias("form_n")), "variants")
        roots = _last_forms(found.where("form is not null"))
        return materialize(found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "spelling-forms", keep=True)
