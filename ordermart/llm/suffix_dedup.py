"""Removal of long byte strings that occur more than once anywhere in a corpus.

Every string of ``length`` bytes holds many shorter ones; the one with the
smallest hash is its anchor. Equal strings have equal anchors at equal places,
so only suffixes that start around the same anchor can share ``length`` bytes.
Neighbouring strings mostly share an anchor and travel together as one context.

1. Anchors that occur once are dropped; nothing around them repeats.
2. Contexts that occur twice or more as a whole repeat in full. A 128-bit digest
   of their bytes tells them apart.
3. The others differ somewhere around a repeated anchor, as at the ends of a
   shared passage. One copy of each such context is cut from its text, and the
   suffixes around each anchor are sorted: a merge sort whose comparisons find
   the common extension of two suffixes by binary search over prefix
   polynomial hashes. Neighbours in that order that share ``length`` bytes are
   repeats, once their bytes are compared, too.

What is shuffled are hashes, about one context in 80 bytes, and each text twice.
Copies are counted before they meet, and an anchor with very many different
contexts has its suffixes counted by digest instead of sorted in one task.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import materialize, scratch_scope

LENGTH = 200
# Different contexts around one anchor up to which their suffixes are sorted in one task.
CROWDED = 8_000
# Bytes of text hashed at once, and of contexts sorted at once (an anchor's contexts stay together).
TEXT_BLOCK, SORT_BLOCK = 1 << 19, 1 << 20
BASE = 0x9E3779B97F4A7C15
_U = np.uint64
_tables: dict[str, np.ndarray] = {}


def _table(kind: str, size: int) -> np.ndarray:
    """Powers of the base or of its inverse modulo 2**64, or the value of each byte."""
    have = _tables.get(kind)
    if have is None or len(have) < size:
        if kind == "bytes":
            have = _mix(np.arange(1, 257, dtype=_U) * _U(BASE))
        else:
            factor = BASE if kind == "powers" else pow(BASE, -1, 1 << 64)
            have = np.cumprod(np.concatenate(([_U(1)], np.full(1 << max(16, (size - 1).bit_length()), factor, _U))))
        _tables[kind] = have
    return have


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _U(32)) * _U(0xD6E8FEB86659FD93)
    x = (x ^ x >> _U(32)) * _U(0xD6E8FEB86659FD93)
    return x ^ x >> _U(32)


class PrefixHashes:
    """Polynomial hashes of any substring of ``raw`` from the hashes of its prefixes."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, _U)
        np.cumsum(_table("bytes", 256)[raw] * _table("powers", len(raw))[:len(raw)], out=self.sums[1:])
        self.inverse = _table("inverse", len(raw) + 1)

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]


def _digests(raw: np.ndarray | bytes, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 128-bit digest of each stretch of bytes, as two numbers."""
    view, digest = memoryview(raw), xxhash.xxh3_128_digest
    halves = np.frombuffer(b"".join([digest(view[a:b]) for a, b in zip(start.tolist(), stop.tolist())]), np.int64)
    return halves[::2], halves[1::2]


def contexts_of(raw: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, both halves of the digest, start, number of strings and anchor offset of each context in a text.

    A context covers the strings of ``length`` bytes, one per start, that have
    the same anchor occurrence; which that is depends on a string's bytes only.
    """
    width = length // 5
    choices = length - width + 1
    for at in range(0, len(raw) - length + 1, TEXT_BLOCK):
        part = raw[at:at + TEXT_BLOCK + length - 1]
        hashes, n = PrefixHashes(part), len(part) - length + 1
        grams = _mix(hashes(np.arange(len(part) - width + 1), width))
        # Hash and position in one number: the minimum is the leftmost smallest hash.
        low = (grams & ~_U(2 * TEXT_BLOCK - 1)) | np.arange(len(grams), dtype=_U)
        span = 1
        while span * 2 <= choices:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        anchor = (np.minimum(low[:n], low[choices - span:choices - span + n]) & _U(2 * TEXT_BLOCK - 1)).astype(np.int64)
        start = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        count = np.diff(np.append(start, n))
        yield grams[anchor[start]], *_digests(part, start, start + count + length - 1), start + at, count, anchor[start] - start


def _find_contexts(length: int) -> Callable:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch["key"], batch["text"]):
                for anchor, context, check, start, count, offset in contexts_of(_bytes(text), length):
                    rows.append((anchor.view(np.int64), context, check, np.full(len(start), key),
                                 start << 32 | count << 16 | offset))
                    size += len(start)
                    if size > 100_000:
                        yield _frame(rows)
                        rows, size = [], 0
            if rows:
                yield _frame(rows)
    return find


def _frame(rows: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("anchor", "context", "check", "key", "place"), map(np.concatenate, zip(*rows)))))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _cut_contexts(length: int) -> Callable:
    """The bytes of the wanted contexts of each text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                for w in wanted:
                    start, count = w["place"] >> 32, w["place"] >> 16 & 0xFFFF
                    rows.append((w["anchor"], w["full"], w["copied"], key, w["place"], raw[start:start + count + length - 1]))
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=["anchor", "full", "copied", "key", "place", "body"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["anchor", "full", "copied", "key", "place", "body"])
    return cut


def sort_suffixes(raw: np.ndarray, suffix: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``length`` bytes within each group.

    Returns the order, and for each place in it whether the suffix there
    shares those bytes with the one before it in its group.
    """
    hashes = PrefixHashes(raw)
    steps = [1 << i for i in reversed(range(length.bit_length()))]

    def extension(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes two suffixes have in common, up to ``length``."""
        common = np.zeros(len(a), np.int64)
        sums, before_a, before_b = hashes.sums, hashes.sums[a], hashes.sums[b]
        shift_a, shift_b = hashes.inverse[a], hashes.inverse[b]
        for step in steps:
            longer = np.minimum(common + step, length)
            equal = (sums[a + longer] - before_a) * shift_a == (sums[b + longer] - before_b) * shift_b
            common = np.where(equal, longer, common)
        return common

    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    size = np.diff(np.append(first, len(order)))
    base, total = np.repeat(first, size), np.repeat(size, size)
    run = 1
    while len(order) and run < size.max():
        at = np.flatnonzero(total > run)
        index, own = at - base[at], order[at]
        side = index // run
        low = np.minimum((side ^ 1) * run, total[at])
        high = np.minimum(low + run, total[at])
        begin, right = low.copy(), side & 1 == 1
        # The place of each suffix in the sibling run; equal ones stay in their order.
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = suffix[own[open_]], suffix[order[base[at[open_]] + middle]]
            common = extension(a, b)
            equal, reach = common == length, np.minimum(common, length - 1)
            after = np.where(equal, right[open_], raw[b + reach] < raw[a + reach])
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        merged = order.copy()
        merged[base[at] + side // 2 * 2 * run + index % run + low - begin] = own
        order, run = merged, run * 2
    same = np.zeros(len(order), bool)
    a, b = suffix[order[:-1]], suffix[order[1:]]
    alike = np.flatnonzero((group[order[:-1]] == group[order[1:]]) & (hashes(a, length) == hashes(b, length)))
    for at in range(0, len(alike), 50_000):  # equal hashes may collide: compare the bytes
        part = alike[at:at + 50_000]
        reach = np.arange(length)
        same[part + 1] = (raw[a[part, None] + reach] == raw[b[part, None] + reach]).all(axis=1)
    return order, same


def _repeats_in(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated stretches of contexts, from all contexts around some anchors."""
    place = rows["place"].to_numpy()
    count, offset = place >> 16 & 0xFFFF, place & 0xFFFF
    raw = np.frombuffer(b"".join(rows["body"]), np.uint8)
    context = np.repeat(np.arange(len(rows)), count)
    within = np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
    begins = np.cumsum(count + length - 1) - (count + length - 1)
    # Only suffixes as far before the same anchor can be equal.
    anchor = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
    order, same = sort_suffixes(raw, begins[context] + within, anchor[context] * 65_536 + offset[context] - within, length)
    repeated = np.zeros(len(context), bool)
    repeated[order] = same | np.append(same[1:], False)
    repeated &= ~rows["copied"].to_numpy(bool)[context]
    edge = np.flatnonzero(np.diff(repeated, prepend=False) | np.concatenate(([True], np.diff(context) != 0)))
    edge = edge[repeated[edge]]
    # A stretch ends before the next string that is no repeat or belongs to another context.
    stop = np.flatnonzero(repeated & (np.append(~repeated[1:], True) | np.append(np.diff(context) != 0, True)))
    start = (place >> 32)[context[edge]] + within[edge]
    return pd.DataFrame({"key": rows["key"].to_numpy()[context[edge]], "start": start, "stop": start + stop - edge + length})


def _sort_around_anchors(length: int) -> Callable:
    """Sorts blocks of contexts; rows arrive ordered by anchor and blocks end between anchors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            bodies = batch["body"].str.len().cumsum().to_numpy()
            ends = np.flatnonzero(np.diff(batch["anchor"].to_numpy())) + 1
            at, done = 0, 0
            if held and len(batch) and held[-1]["anchor"].iloc[-1] != batch["anchor"].iloc[0]:
                ends = np.concatenate(([0], ends))
            for end in ends:
                have = size + (bodies[end - 1] - done if end else 0)
                if have >= SORT_BLOCK:
                    yield _repeats_in(pd.concat([*held, batch.iloc[at:end]]), length)
                    held, size, at, done = [], 0, end, bodies[end - 1] if end else 0
            if at < len(batch):
                held.append(batch.iloc[at:])
                size += bodies[-1] - done
        if held:
            yield _repeats_in(pd.concat(held), length)
    return run


def _suffix_digests(length: int) -> Callable:
    """One row per string of the contexts around crowded anchors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for copied, key, place, body in zip(batch["copied"], batch["key"], batch["place"], batch["body"]):
                start = np.arange(place >> 16 & 0xFFFF)
                string, check = _digests(body, start, start + length)
                yield pd.DataFrame({"string": string, "check": check, "uses": 2 if copied else 1, "key": key, "start": (place >> 32) + start})
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows under a key of their content, so that neither null nor repeated ids matter."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(key, spans): the byte stretches of each text that repeated strings of ``length`` bytes cover.

    ``key`` is xxhash64(doc_id, text). Spans are structs of start and stop,
    may overlap and are in no order. Texts without repeats have no row.
    """
    keyed = _keyed(docs)
    with scratch_scope(docs.sparkSession):
        found = materialize(keyed.select("key", "text").mapInPandas(
            _find_contexts(length), "anchor long, context long, check long, key long, place long"), "contexts")
        differ = F.min("context") != F.max("context"), F.min("check") != F.max("check")
        # Written before the join, so that Spark can split the contexts of a very common anchor.
        anchors = materialize(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (differ[0] | differ[1]).alias("mixed"))
                              .where("n > 1").select("anchor", "mixed"), "anchors")
        repeated = materialize(found.join(anchors.hint("merge"), "anchor"), "repeated", keep=True)
    # Contexts around one anchor that differ, each with one of its places.
    different = repeated.where("mixed").groupBy("anchor", "context", "check").agg(
        (F.count(F.lit(1)) > 1).alias("copied"), F.min(F.struct("key", "place")).alias("one"))
    different = materialize(different.select("anchor", "context", "check", "copied", "one.key", "one.place"), "different")
    # Around an anchor whose contexts are all copied, everything is known to repeat.
    open_anchors = materialize(different.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.every("copied").alias("known"))
                               .where("not known").select("anchor", (F.col("n") > crowded).alias("full")), "open-anchors")
    wanted = different.join(open_anchors, "anchor").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "full", "copied", "place")).alias("wanted"))
    bodies = materialize(keyed.join(wanted, "key").mapInPandas(
        _cut_contexts(length), "anchor long, full boolean, copied boolean, key long, place long, body binary"), "bodies")
    partial = bodies.where("not full").drop("full").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInPandas(_sort_around_anchors(length), "key long, start int, stop int")
    if not open_anchors.where("full").isEmpty():
        strings = materialize(bodies.where("full").mapInPandas(
            _suffix_digests(length), "string long, check long, uses int, key long, start int"), "strings")
        twice = materialize(strings.groupBy("string", "check").agg(F.sum("uses").alias("n")).where("n > 1").select("string", "check"), "twice")
        partial = partial.unionByName(strings.where("uses = 1").join(twice, ["string", "check"]).select(
            "key", "start", (F.col("start") + length).alias("stop")))
    start = F.shiftright("place", 32).cast("int")
    stop = (start + F.shiftright("place", 16).bitwiseAND(F.lit(0xFFFF)).cast("int") + (length - 1)).cast("int")
    copied = repeated.where("mixed").join(different.where("copied").select("anchor", "context", "check"), ["anchor", "context", "check"])
    whole = repeated.where("not mixed").select("key", "place").unionByName(copied.select("key", "place")) \
        .select("key", start.alias("start"), stop.alias("stop"))
    return whole.unionByName(partial).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _merged(spans, size: int) -> list[tuple[int, int]]:
    """The spans as maximal stretches in order."""
    if spans is None or not len(spans):
        return []
    start = np.array([s["start"] for s in spans])
    stop = np.array([s["stop"] for s in spans])
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.concatenate(([True], start[1:] > stop[:-1]))
    return list(zip(start[new].tolist(), stop[np.append(np.flatnonzero(new)[1:] - 1, len(stop) - 1)].tolist()))


def _kept(raw: bytes, stretches: list[tuple[int, int]]) -> bytes:
    edges = [0, *[x for s in stretches for x in s], len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _whole_characters(raw: bytes, stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches without the characters they cover in part."""
    inside = []
    for a, b in stretches:
        while a < b and raw[a] & 0xC0 == 0x80:
            a += 1
        while a < b < len(raw) and raw[b] & 0xC0 == 0x80:
            b -= 1
        inside.append((a, b))
    return inside


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with every repeated string of ``length`` bytes taken out of ``text``.

    All occurrences go, also those inside one text. Characters that a
    repeated string covers only in part stay. Null texts stay null; a text
    that is all repeats becomes empty. Columns keep their names and order.
    """
    taken = {c.lower() for c in docs.columns}
    key, found_spans = (next(n for i in itertools.count() if (n := f"{name}{i}") not in taken) for name in ("_key", "_spans"))
    spans = repeated_spans(docs, length).select(F.col("key").alias(key), F.col("spans").alias(found_spans))

    @F.pandas_udf(docs.schema["text"].dataType)
    def remaining(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, spans_of in zip(texts, found):
            if text is not None and spans_of is not None:
                raw = text.encode("utf-8", "surrogatepass")
                text = _kept(raw, _whole_characters(raw, _merged(spans_of, len(raw)))).decode("utf-8", "surrogatepass")
            out.append(text)
        return pd.Series(out, dtype=object)
    joined = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(spans, key, "left")
    return joined.withColumn("text", remaining("text", found_spans)).select(*docs.columns)


def repeat_digests(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Per document its bytes, how many repeated strings cover, in how many stretches, and a digest of the rest.

    A null text counts as empty. Repeated rows are documents of their own.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                stretches = _merged(spans, len(raw))
                rows.append((doc_id, len(raw), sum(b - a for a, b in stretches), len(stretches),
                             hashlib.sha256(_kept(raw, stretches)).hexdigest()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out
    return _keyed(docs).join(repeated_spans(docs, length, crowded), "key", "left").mapInPandas(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``repeat_digests`` of the documents table."""
    return repeat_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
