"""Near-duplicate documents by 64-bit SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits // segments`` bits in one of their segments. Each fingerprint is
therefore filed under its segments, and looked up under every value within
that small Hamming ball of its own; full distances are verified in the join.
A pair that differs inside the ball is met from its smaller segment only.

Work is done on distinct fingerprints, so exact copies cost one entry. Where
very many different fingerprints share a segment value, pairs would grow with
the square of their number; those are joined through midpoints instead: two
fingerprints at most ``max_bits`` apart always share a value that is at most
half as far from each, and everything that shares a value within half the
distance on both sides is linked to the value's smallest member.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.components import component_labels
from ordermart.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
HASH_SEED = 42
# Distinct fingerprints under one segment value from which midpoints are cheaper than pairs.
CROWDED = 4_000


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, lowest bit first."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 256):
        bits = np.unpackbits(hashes[at:at + 255 * 256].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        # Eight one-byte counters share a 64-bit word, which holds 255 additions.
        words = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        total += words.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return total


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())),
                         np.uint64, len(words) - width + 1)
    return int(np.packbits(_bit_counts(hashes) * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash over word shingles of the whole text, ASCII letters lower-cased."""
    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")
    return simhash(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """(shift, width) of each segment of a 64-bit fingerprint."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _key(shift: int, width: int) -> Column:
    return F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))


def _masks(width: int, bits: int) -> list[int]:
    return [sum(1 << b for b in chosen) for k in range(1, bits + 1) for chosen in combinations(range(width), k)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS,
                      crowded: int = CROWDED) -> DataFrame:
    """(a, b): ids of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per distinct ``fp`` with its ``node`` id. Every
    such pair is connected by the links; in crowded neighbourhoods through a
    third fingerprint.
    """
    filed = prints.select("fp", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("seg"), _key(*s).alias("key")) for i, s in enumerate(_segments(segments))])).alias("_s")) \
        .select("fp", "node", "_s.seg", "_s.key")
    full = filed.groupBy("seg", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded)
    hot = materialize(filed.join(full, ["seg", "key"]).select("fp").distinct().withColumn("hot", F.lit(True)), "crowded")
    if not hot.isEmpty():
        filed = filed.join(hot, "fp", "left")
    else:
        filed = filed.withColumn("hot", F.lit(None).cast("boolean"))
    filed = filed.withColumn("hot", F.coalesce("hot", F.lit(False)))
    probes = None
    for i, (_, width) in enumerate(_segments(segments)):
        # Only bits that are 0 are flipped, so each pair is met from one side.
        masks = F.array(*[F.lit(m).cast("long") for m in [0, *_masks(width, max_bits // segments)]])
        part = filed.where(F.col("seg") == i).select(F.col("fp").alias("fp2"), F.col("node").alias("node2"),
                                                     F.col("hot").alias("hot2"), "seg", "key", F.explode(masks).alias("mask"))
        if max_bits // segments == 1:
            part = part.where(F.col("key").bitwiseAND(F.col("mask")) == 0)
        part = part.select("fp2", "node2", "hot2", "seg", F.col("key").bitwiseXOR(F.col("mask")).alias("key"))
        probes = part if probes is None else probes.unionByName(part)
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= max_bits
    entries = filed.select("fp", "node", "hot", "seg", "key")

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        met = (left.seg == right.seg) & (left.key == right.key) & (left.fp != right.fp2) & near
        return left.join(right, met).select(F.col("node").alias("a"), F.col("node2").alias("b"))

    if hot.isEmpty():
        return pairs(entries, probes)
    around = [0, *[_signed(m) for m in _masks(64, (max_bits + 1) // 2)]]
    points = hot.join(prints, "fp").select("node", F.explode(F.array(*[F.lit(m).cast("long") for m in around])).alias("m"), "fp") \
        .select("node", F.col("fp").bitwiseXOR(F.col("m")).alias("point"), F.bit_count("m").alias("away"))
    return (pairs(entries, probes.where("not hot2"))
            .unionByName(pairs(entries.where("not hot"), probes.where("hot2")))
            .unionByName(_through_midpoints(points, max_bits)))


def _through_midpoints(points: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a point, at distances that add up to ``max_bits`` at most.

    For an even limit both may be half the limit away. For an odd one the
    farther may be one bit farther than the nearer, so members at the larger
    distance are linked to one at a smaller distance only.
    """
    inner = max_bits // 2
    first = points.where(F.col("away") <= inner).groupBy("point").agg(F.min("node").alias("a"))
    return points.join(first, "point").where("node <> a").select("a", F.col("node").alias("b"))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                   crowded: int = CROWDED) -> DataFrame:
    """Per document its fingerprint and the smallest ``doc_id`` of its near-duplicate group.

    Documents without words share fingerprint zero and so form one group.
    Rows with the same ``doc_id`` count as one document and join their
    groups; rows without one get a group only through an equal text's id.
    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct")
    same_doc = prints.join(distinct, "fp").where("doc_id <> node") if _repeats_ids(prints) else None
    links = fingerprint_links(distinct, max_bits, crowded=crowded)
    if same_doc is not None:
        links = links.unionByName(same_doc.select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    labels = component_labels(links, "a", "b")
    grouped = distinct.join(labels, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(grouped, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group of nearly equal texts.

    That is the row of the smallest id; rows without an id stay only in groups
    where no row has one. Of a row that is repeated whole, one copy stays.
    Different texts under one id are separate documents.
    """
    # Ids have no spaces, so equal keys mean equal ids and texts.
    key = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit(""))))
    prints = materialize(docs.select("doc_id", key.alias("row"), fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    distinct = materialize(prints.groupBy("fp").agg(first.alias("first")), "distinct")
    labels = component_labels(fingerprint_links(distinct.select("fp", F.col("fp").alias("node")), max_bits), "a", "b")
    kept = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left") \
        .groupBy(F.coalesce("component", "fp").alias("component")).agg(F.min("first").alias("first")) \
        .select("first.row", F.lit(True).alias("kept"))
    copies = materialize(prints.groupBy("row").agg(F.count(F.lit(1)).alias("n")).join(kept, "row", "left")
                         .where("kept is null or n > 1").select("row", F.coalesce("kept", F.lit(False)).alias("kept")), "copies")
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("row"))  # column names cannot clash
    left = keyed.join(copies, "row", "left_anti")
    repeated = copies.where("kept").select("row")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return left.select("doc.*")


def _repeats_ids(prints: DataFrame) -> bool:
    """True when one id occurs with different fingerprints."""
    return not prints.groupBy("doc_id").agg(F.min("fp").alias("x"), F.max("fp").alias("y")).where("x <> y").isEmpty()


def document_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``simhash_groups`` of the documents table."""
    return simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
