"""Mixing sources to target weights by temperature.

Source shares of all tokens are raised to an exponent between 0 (every source
alike) and 1 (as found) and normalised. The exponent is found by repeated
section of that range: the smallest that repeats no source too often, or the
largest that reaches a wanted entropy. The weights are then realised without
drawing at random: every pass over a source is a permutation given by a keyed
hash, the last pass is cut where the source's token budget is used up, and the
passes are laid out over blocks that each hold every source in its weight.

All steps are column expressions, aggregates and joins. A source is never
gathered in one task: its permutation is cut from two histograms of the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.session import materialize

# Passes over the rarest source when the most frequent one gets a single pass.
MAX_PASSES = 1.5
BLOCKS = 1_000
SEED = 17
# Slices of a permutation in each of the two histograms that find its cut.
SLICES = 4_096
# Exponents tried at once, and how often the range between two of them is cut again.
SECTIONS, ROUNDS = 32, 5


def _tokens() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def _source() -> Column:
    return F.coalesce("source", F.lit(""))


def _place(pass_number: Column, seed: int) -> Column:
    """The row's place in its source's permutation of one pass: a whole number below SLICES squared."""
    return F.pmod(F.xxhash64(F.lit(seed), pass_number.cast("int"), "doc_id", "text_hash"), F.lit(SLICES * SLICES))


def mixing_exponent(sources: DataFrame, max_passes: float | None = MAX_PASSES, min_entropy: float | None = None) -> float:
    """The exponent for the token shares in ``sources`` (source, tokens).

    With ``max_passes``, the smallest exponent at which no source is repeated
    more often than that while the largest is passed once. With
    ``min_entropy`` (in nats), the largest exponent whose weights reach it; 0
    if none does. Given both, the limit on passes prevails.
    """
    total, most = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    shares = sources.where("tokens > 0").select((F.col("tokens") / F.lit(total)).alias("p"), (F.lit(most) / F.col("tokens")).alias("rarer"))

    def section(wanted: str, upward: bool) -> float:
        """The end of the range where ``wanted`` holds; it holds from there up, or down."""
        low, high = 0.0, 1.0
        for _ in range(ROUNDS):
            step = (high - low) / SECTIONS
            tried = F.explode(F.array(*[F.lit(low + i * step) for i in range(SECTIONS + 1)]))
            power = F.pow("p", F.col("x"))
            holds = [r["x"] for r in shares.select("p", "rarer", tried.alias("x")).groupBy("x").agg(
                F.max(F.pow("rarer", 1 - F.col("x"))).alias("passes"),
                (F.log(F.sum(power)) - F.sum(power * F.col("x") * F.log("p")) / F.sum(power)).alias("entropy"),
            ).where(wanted).collect()]
            if not holds:
                return high if upward else low
            low, high = (max(low, min(holds) - step), min(holds)) if upward else (max(holds), min(high, max(holds) + step))
        return high if upward else low

    exponent = 1.0
    if min_entropy is not None:
        exponent = section(f"entropy >= {min_entropy!r}", upward=False)
    if max_passes is not None:
        least = section(f"passes <= {max_passes!r}", upward=True)
        exponent = least if min_entropy is None else max(exponent, least)
    return exponent


def mixing_plan(docs: DataFrame, max_passes: float | None = MAX_PASSES, min_entropy: float | None = None,
                budget_tokens: int | None = None, seed: int = SEED) -> DataFrame:
    """Per source its tokens, weight, number of ``passes`` and the ``cut`` of the last, partial one.

    ``budget_tokens`` is the size of the mixture; left out, it is the least at
    which every document is used at least once.
    """
    sizes = materialize(docs.select(_source().alias("source"), _tokens().alias("tokens"), "doc_id",
                                    F.xxhash64("text").alias("text_hash")), "sizes")
    sources = materialize(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = mixing_exponent(sources, max_passes, min_entropy)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    whole, most = sources.where("tokens > 0").agg(F.sum(power), F.max("tokens")).first()
    if budget_tokens is None and most:
        budget_tokens = most * whole / most ** exponent
    planned = sources.select(
        "source", "tokens", F.when(F.col("tokens") > 0, power / F.lit(whole)).otherwise(0.0).alias("weight"),
        # Sources without any word are passed once; a rounding error is no partial pass.
        F.when(F.col("tokens") > 0, F.round(power / F.lit(whole) * F.lit(budget_tokens).cast("double") / F.col("tokens"), 9)).otherwise(1.0).alias("passes"))
    planned = materialize(planned, "passes")
    last = F.floor("passes").cast("int")
    place = F.pmod(F.xxhash64(F.lit(seed), last, "doc_id", "text_hash"), F.lit(SLICES * SLICES))
    placed = sizes.join(planned.select(
        "source", "passes", ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("room")), "source") \
        .select("source", "tokens", "room", place.alias("place"))

    def cut(rows: DataFrame, slice_of: Column) -> DataFrame:
        """The slice in which each source's room is used up, and the room left there."""
        counts = rows.groupBy("source", "room", slice_of.alias("slice")).agg(F.sum("tokens").alias("n"))
        before = F.sum("n").over(Window.partitionBy("source").orderBy("slice")) - F.col("n")
        return counts.select("source", "slice", (F.col("room") - before).alias("left")).where("left > 0") \
            .groupBy("source").agg(F.max("slice").alias("slice"), F.min("left").alias("left"))

    coarse = materialize(cut(placed, F.floor(F.col("place") / SLICES)), "coarse")
    inside = placed.drop("room").join(coarse, "source").where(F.floor(F.col("place") / SLICES) == F.col("slice")) \
        .select("source", "tokens", F.col("left").alias("room"), "place")
    fine = cut(inside, F.col("place") % SLICES).select("source", F.col("slice").alias("fine"))
    ends = coarse.join(fine, "source").select("source", (F.col("slice") * SLICES + F.col("fine") + 1).alias("cut"))
    return materialize(planned.join(ends, "source", "left").withColumn("cut", F.coalesce("cut", F.lit(0)).cast("long")), "plan")


def mix_rows(docs: DataFrame, plan: DataFrame, blocks: int = BLOCKS, seed: int = SEED) -> DataFrame:
    """The mixture: each row of ``docs``, as column ``doc``, as often as ``plan`` says.

    Beside it are mix_pass (0 for the first), mix_block (0 to ``blocks`` - 1; each
    holds every source in its weight) and mix_order, by which a block is
    shuffled. Null and empty source names are one source.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"), _source().alias("source"))
    rows = rows.join(plan.select("source", "passes", "cut"), "source") \
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.floor("passes").cast("int"))))
    rows = rows.withColumn("place", _place(F.col("mix_pass"), seed)).where((F.col("mix_pass") < F.floor("passes")) | (F.col("place") < F.col("cut")))
    along = (F.col("mix_pass") + F.col("place") / (SLICES * SLICES)) / F.greatest("passes", F.lit(1e-9))
    return rows.select("doc", "mix_pass", F.least(F.floor(along * blocks), F.lit(blocks - 1)).cast("int").alias("mix_block"),
                       F.xxhash64(F.lit(seed + 1), "place", "doc_id").alias("mix_order"))


def mix(docs: DataFrame, plan: DataFrame, blocks: int = BLOCKS, seed: int = SEED) -> DataFrame:
    """``mix_rows`` with the columns of ``docs`` themselves; those named like an added one are replaced."""
    added = ["mix_pass", "mix_block", "mix_order"]
    return mix_rows(docs, plan, blocks, seed).select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in added], *added)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture of the documents table as a list: what to read, in which block and order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix(docs, mixing_plan(docs)).select("doc_id", "source", _tokens().alias("n_tokens"), "mix_pass", "mix_block", "mix_order")
