"""Toxicity scores from character n-grams weighted by naive Bayes.

A text's features are the byte n-grams that occur in it, hashed into a fixed
number of buckets. Over the labelled texts Spark counts in how many toxic and
clean ones each bucket occurs; the log ratio of the two scales the feature. A
logistic regression on the clearest buckets turns them into a probability. Both
are fitted on at most ``FIT_ROWS`` labelled texts; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import materialize

# Long enough for the start of a word, with the space before it, to tell words apart.
NGRAMS = (6, 8)
BUCKETS = 1 << 20
FEATURES = 4_096
# Least standard errors a bucket's log ratio is away from zero, and least texts it occurs in.
CLEAR, MIN_TEXTS = 4.0, 5
FIT_ROWS = 20_000
PREDICT_FROM = 0.3
HELD_OUT = 2


def ngram_buckets(text: str | None) -> np.ndarray:
    """The bucket of every character n-gram of the lower-cased text; white space counts as one space."""
    raw = np.frombuffer(" ".join(["", *(text or "").lower().split(), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for n in NGRAMS:
        if len(raw) >= n:
            h = np.full(len(raw) - n + 1, n, np.uint32)
            for i in range(n):
                h = (h ^ raw[i:len(raw) - n + 1 + i]) * np.uint32(0x01000193)
            h = (h ^ h >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            found.append((h ^ h >> np.uint32(12)) & np.uint32(BUCKETS - 1))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class ToxicityModel:
    """Weight per bucket (zero: not a feature) and intercept; scores any number of texts."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        buckets = ngram_buckets(text)
        used = np.unique(buckets[self.weights[buckets] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[used].sum() + self.intercept, -30, 30))))


def _clear_buckets(labelled: DataFrame, clean: int, toxic: int) -> pd.DataFrame:
    """The buckets that tell toxic from clean texts best, with their log ratio: at most FEATURES rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"]):
                seen[int(is_toxic), np.unique(ngram_buckets(text))] += 1
        used = np.flatnonzero(seen.any(axis=0))
        for at in range(0, len(used), 50_000):
            part = used[at:at + 50_000]
            yield pd.DataFrame({"bucket": part, "clean": seen[0, part], "toxic": seen[1, part]})

    parts = labelled.select("text", "toxic").mapInPandas(count, "bucket int, clean int, toxic int")
    counts = parts.groupBy("bucket").agg((F.sum("clean") + 1).alias("c"), (F.sum("toxic") + 1).alias("t")) \
        .where(F.col("c") + F.col("t") >= MIN_TEXTS + 2)
    ratio = F.log(F.col("t") / (toxic + 2)) - F.log(F.col("c") / (clean + 2))
    return counts.select("bucket", ratio.alias("ratio"), (F.abs(ratio) / F.sqrt(1 / F.col("t") + 1 / F.col("c"))).alias("clear")) \
        .where(F.col("clear") >= CLEAR).orderBy(F.desc("clear"), "bucket").limit(FEATURES).toPandas()


def _fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
                  penalty: float = 1e-4, steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by gradient steps scaled per feature."""
    n = len(labels)
    w = np.zeros(width + 1)  # the last is the intercept
    w[-1] = np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, values * w[columns], minlength=n) + w[-1]
        miss = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        slope = np.append(np.bincount(columns, values * miss[rows], minlength=width) / n + penalty * w[:-1], miss.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on all given rows of ``text`` and ``toxic`` (0 or 1); ``training_rows`` bounds their number.

    Rows without a label are ignored. Without labelled rows every text scores
    one half; with one class only, every text scores near that class.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1))
    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    weights = np.zeros(BUCKETS, np.float32)
    if not clean or not toxic:
        return ToxicityModel(weights, 0.0 if clean == toxic else (6.0 if toxic else -6.0))
    chosen = _clear_buckets(labelled, clean, toxic)
    if chosen.empty:
        return ToxicityModel(weights, float(np.log(toxic / clean)))
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen["bucket"]] = np.arange(len(chosen))
    slots = labelled.sparkSession.sparkContext.broadcast(place)  # of fixed size

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def features(texts: pd.Series) -> pd.Series:
        found = (slots.value[np.unique(ngram_buckets(t))] for t in texts)
        return pd.Series([f[f >= 0] for f in found], dtype=object)

    sample = labelled.select(features("text").alias("f"), "toxic").toPandas()
    scale = chosen["ratio"].to_numpy()
    columns = np.concatenate([*sample["f"], np.zeros(0, np.int32)]).astype(np.int64)
    rows = np.repeat(np.arange(len(sample)), [len(f) for f in sample["f"]])
    w, b = _fit_logistic(rows, columns, scale[columns], sample["toxic"].to_numpy(float), len(chosen))
    weights[chosen["bucket"]] = w * scale
    return ToxicityModel(weights, b)


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Texts of up to ``rows`` labelled documents, spread over the ids by hash."""
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    # At most ``rows`` rows of two numbers, whatever the corpus.
    return materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")
    return docs.select("doc_id", score("text").alias("score"))


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of the ids, by checksum, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the documents table with a model trained on the labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out())
    model = train(training_rows(docs, labels))
    return score_texts(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                           (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
