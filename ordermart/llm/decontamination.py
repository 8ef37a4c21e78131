"""Finds and removes benchmark passages in training texts.

Benchmark texts are cut into windows of ten words. A window that occurs in a
document marks its words there; whole documents or just the marked spans can
then be removed. Words are runs of ASCII letters and digits and of all
characters beyond ASCII, with A to Z in lower case.

The windows are sent to all tasks as a set of hashes. A task turns a text into
word numbers, looks at stretches made of benchmark words only, finds their
hashes in the set and compares the words themselves before it counts a hit.
Windows that are too many to send at once are sent in blocks, each of which
looks through all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import materialize

WINDOW_WORDS = 10
# Bytes of window text sent to the tasks at once.
BLOCK_BYTES = 64 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = "n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>"


def _words(text: str | None) -> list[bytes]:
    # Bytes lower-case ASCII letters only, and every byte of a longer character belongs to a word.
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item, gram): each item's distinct windows, words joined by spaces.

    An item with fewer words is one window; one without words has none.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = _words(text)
                grams = {b" ".join(words[i:i + window_words]).decode("utf-8", "surrogatepass")
                         for i in range(max(1, len(words) - window_words + 1))} if words else ()
                yield pd.DataFrame({"item": item, "gram": sorted(grams)}, dtype="object")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInPandas(cut, "item string, gram string").distinct()


class _Windows:
    """Windows of one word count: sorted hashes, the words behind them and the items they come from."""

    def __init__(self, words: np.ndarray, items: list[list[str]]):
        self.width = words.shape[1]
        hashes = _hashes(words)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.words, self.items = hashes[order], words[order], [items[i] for i in order]

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, window) of each occurrence in a text's word numbers."""
        known = np.concatenate(([0], np.cumsum(numbers > 0)))
        starts = np.flatnonzero(known[self.width:] - known[:-self.width] == self.width)
        if not len(starts):
            return starts, starts
        grams = numbers[starts[:, None] + np.arange(self.width)]
        hashes = _hashes(grams)
        at, end = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        hits = []
        while len(open_ := np.flatnonzero(at < end)):  # windows with equal hashes, one after the other
            same = open_[(self.words[at[open_]] == grams[open_]).all(axis=1)]
            hits.append((starts[same], at[same].copy()))
            at[open_] += 1
        return tuple(np.concatenate(x) for x in zip(*hits)) if hits else (starts[:0], starts[:0])


def _hashes(grams: np.ndarray) -> np.ndarray:
    total = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        total = (total ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _window_set(grams: pd.DataFrame) -> tuple[dict[bytes, int], list[_Windows]]:
    """Numbers of all benchmark words, from 1, and the windows by word count."""
    numbers: dict[bytes, int] = {}
    by_width: dict[int, tuple[list, list]] = {}
    for gram, rows in grams.groupby("gram")["item"]:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in gram.encode("utf-8", "surrogatepass").split(b" ")]
        listed = by_width.setdefault(len(words), ([], []))
        listed[0].append(words)
        listed[1].append([i for i in rows if i is not None])
    return numbers, [_Windows(np.array(w, np.int64), i) for w, i in by_width.values()]


def _spans(raw: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Byte positions of each stretch of hit words in a lower-cased text."""
    turns = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    places = [m.span() for m in _WORD.finditer(raw)]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(turns[::2], turns[1::2])]


def _scan(text: str | None, numbers: dict[bytes, int], windows: list[_Windows]) -> tuple:
    """Word count, words hit, their spans and the items found in one text."""
    words = _words(text)
    ids = np.fromiter(map(numbers.get, words, repeat(0)), np.int64, len(words))
    edge, items = np.zeros(len(words) + 1, np.int64), set()
    for group in windows:
        if group.width <= len(words):
            starts, which = group.find(ids)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + group.width, -1)
            for w in np.unique(which):
                items.update(group.items[w])
    hit = np.cumsum(edge)[:-1] > 0
    if not hit.any():
        return len(words), 0, [], []
    return len(words), int(hit.sum()), _spans(text.encode("utf-8", "surrogatepass").lower(), hit), sorted(items)


def _merged(text: str | None, spans) -> tuple:
    """Word count, words inside ``spans`` found by different blocks, and their stretches in the text."""
    words = len(_words(text))
    if spans is None:
        return words, 0, []
    raw = text.encode("utf-8", "surrogatepass").lower()
    starts = np.fromiter((m.start() for m in _WORD.finditer(raw)), np.int64, words)
    edge = np.zeros(words + 1, np.int64)
    np.add.at(edge, np.searchsorted(starts, [s["start"] for s in spans]), 1)
    np.add.at(edge, np.searchsorted(starts, [s["end"] for s in spans]), -1)
    hit = np.cumsum(edge)[:-1] > 0
    return words, int(hit.sum()), _spans(raw, hit)


def _scanner(spark: SparkSession, grams: pd.DataFrame):
    """Column function that scans texts for the given windows."""
    sent = spark.sparkContext.broadcast(_window_set(grams))

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_scan(t, *sent.value) for t in texts], columns=["n_words", "n_hit", "spans", "items"])
    return scan


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``found``: n_words, n_hit, spans and items.

    ``docs`` needs a column text, ``benchmark`` item_id and text. n_hit counts
    the words inside any window, spans are their stretches as byte positions in
    the UTF-8 text, and items lists the ids of the items met, as sorted strings.
    Null and empty texts have no words. Items without an id mark words but
    are not listed; repeated items count once. An existing column ``found``
    is replaced.
    """
    spark = docs.sparkSession
    grams = benchmark_windows(benchmark, window_words)
    size = grams.agg(F.sum(F.octet_length("gram") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes)
    if blocks <= 1:
        return docs.withColumn("found", _scanner(spark, grams.toPandas())("text"))
    # Results depend on the text alone, so the blocks' findings meet by its hash; most texts have none.
    key = F.sha2(F.coalesce("text", F.lit("")), 256)
    part = F.pmod(F.xxhash64("gram", "item"), F.lit(blocks))
    texts = docs.select(key.alias("_text_key"), "text")
    hits = None
    for b in range(blocks):
        scan = _scanner(spark, grams.where(part == b).toPandas())
        block = texts.select("_text_key", scan("text").alias("f")).where("f.n_hit > 0").select("_text_key", "f.spans", "f.items").distinct()
        hits = block if hits is None else hits.unionByName(block)
    # Written first, so that Spark can split the join where one text has very many copies.
    merged = materialize(hits.groupBy("_text_key").agg(
        F.flatten(F.collect_list("spans")).alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("_items")), "benchmark-hits")

    @F.pandas_udf(_FOUND)
    def whole(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = [(*_merged(t, s), [] if i is None else list(i)) for t, s, i in zip(texts, spans, items)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), key.alias("_text_key")).join(merged, "_text_key", "left")
    return packed.select("_doc.*", "_spans", "_items").withColumn("found", whole("text", "_spans", "_items")).drop("_spans", "_items")


def _cut(text: Column, spans: Column) -> Column:
    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if found is not None and len(found):
                raw, at, kept = text.encode("utf-8", "surrogatepass"), 0, []
                for s in found:
                    kept.append(raw[at:s["start"]])
                    at = s["end"]
                text = b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")
            out.append(text)
        return pd.Series(out, dtype="object")
    return without(text, spans)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, **options) -> DataFrame:
    """``docs`` without benchmark passages, or without the documents that hold any."""
    packed = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = find_benchmark(packed, benchmark, **options)
    if whole_documents:
        return found.where("found.n_hit = 0").select("doc.*")
    return found.select(*[_cut(F.col("text"), F.col("found.spans")).alias(c) if c == "text" else F.col("doc")[c].alias(c)
                          for c in docs.columns])


def document_benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its words, those inside benchmark windows, and the items met, as a count and a digest of their ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_benchmark(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
