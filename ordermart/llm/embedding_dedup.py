"""Near-duplicate vectors by an exact metric range join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart, so a cosine threshold is a
distance r. A vector belongs to the cell of its nearest pivot. Two vectors in
different cells lie on either side of the plane halfway between the pivots, so
by the triangle inequality their distances to that plane add up to r at most
and one of them is r / 2. Only vectors that near to the plane are copied to the
other cell, as guests. Every cell then compares its members with one another
and with its guests on its own. No pair is lost; one that two cells could meet
is counted in the cell with the smaller number.

Equal vectors are one entry with a count. Large cells are cut into blocks of
members, each with all guests and members of its cell, so no task holds a cell
that grows with the data. A block returns how many vectors each of its rows is
linked to and just enough links to connect its groups, not a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.components import component_labels
from ordermart.session import materialize

MIN_COSINE = 0.95
# Vectors per pivot aimed at, and the most pivots (they are broadcast).
CELL_VECTORS = 4_000
MAX_PIVOTS = 4_096
# Members compared at a time, and the rows of each slice on the other side.
BLOCK_VECTORS = 8_000
SLICE_VECTORS = 1_000


def _usable(vector: str) -> F.Column:
    """True for vectors without null or non-finite components and with some length."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & whole & F.exists(vector, lambda x: x != 0)


def _unit(rows: pd.Series) -> np.ndarray:
    """Rows scaled to length one in double precision; scaled down first, so squares stay finite."""
    x = np.stack([np.asarray(r, np.float64) for r in rows])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pivots(vectors: DataFrame, rows: int) -> np.ndarray:
    """A bounded, reproducible choice of pivots; any choice gives exact results."""
    wanted = min(MAX_PIVOTS, max(1, rows // CELL_VECTORS))
    chosen = vectors.orderBy(F.xxhash64("node")).limit(wanted).select("vector").toPandas()["vector"]
    return _unit(chosen)


def _assign(vectors: DataFrame, pivots, radius: float) -> DataFrame:
    """Each vector once in its own cell and once, as guest, in every cell whose border is near.

    A vector in its own cell also lists the cells it is a guest of.
    """
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres = pivots.value
        between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
        for whole in batches:
            for cut in range(0, len(whole), 2_000):
                batch = whole.iloc[cut:cut + 2_000]
                dots = _unit(batch["vector"]) @ centres.T
                every = np.arange(len(dots))
                home = dots.argmax(axis=1).astype(np.int32)
                # Distance to the plane halfway between the pivots, written without division.
                guest = dots[every, home][:, None] - dots <= (radius / 2 + 1e-9) * between[home]
                guest[every, home] = False
                rows = batch[["node", "copies", "vector"]]
                yield rows.assign(cell=home, home=home, visits=[np.flatnonzero(g).astype(np.int32) for g in guest])
                row, cell = np.nonzero(guest)
                for part in range(0, len(row), 20_000):
                    at = row[part:part + 20_000]
                    yield rows.iloc[at].assign(cell=cell[part:part + 20_000].astype(np.int32), home=home[at], visits=None)
    kept = [vectors.schema[c].dataType.simpleString() for c in ("node", "copies", "vector")]
    return vectors.mapInPandas(cells, "node {}, copies {}, vector {}, cell int, home int, visits array<int>".format(*kept))


class _Groups:
    """Joins ids into groups and says which links were needed for it."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def _top(self, x: int) -> int:
        while (up := self.above.get(x, x)) != x:
            self.above[x] = x = self.above.get(up, up)
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self._top(a), self._top(b)
        self.above[a] = b
        return a != b


def _compare(min_cosine: float):
    """Link counts and connecting links between the members of one block and everything beside them in their cell."""
    def links(cell: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, members, groups = [], None, _Groups()
        for batch in batches:  # sorted: members of the block first
            mine = batch["member"].to_numpy()
            if mine.any():
                parts.append(batch[mine])
            others = batch[~mine]
            if others.empty or not parts:
                continue
            if members is None:
                members = pd.concat(parts).sort_values("node")
                node, copies, unit = members["node"].to_numpy(), members["copies"].to_numpy(np.float64), _unit(members["vector"])
                near = np.zeros(len(node))
                visits = {}  # by cell: which members are guests there
                lists = [v if v is not None else [] for v in members["visits"]]
                at, where = np.repeat(np.arange(len(lists)), [len(v) for v in lists]), np.concatenate([*lists, []]).astype(int)
                for other in np.unique(where[where < cell]):
                    visits[other] = np.zeros(len(node), bool)
                    visits[other][at[where == other]] = True
            for cut in range(0, len(others), SLICE_VECTORS):
                part = others.iloc[cut:cut + SLICE_VECTORS]
                ids, home, weight = part["node"].to_numpy(), part["home"].to_numpy(), part["copies"].to_numpy(np.float64)
                hit = unit @ _unit(part["vector"]).T >= min_cosine
                # A vector is not its own neighbour.
                same = np.minimum(np.searchsorted(node, ids), len(node) - 1)
                equal = np.flatnonzero(node[same] == ids)
                hit[same[equal], equal] = False
                rows, columns = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
                if not len(rows):
                    continue
                hit = hit[np.ix_(rows, columns)]
                for k in np.flatnonzero(home[columns] < cell):  # met in the smaller cell as well, if the member is a guest there
                    if (there := visits.get(home[columns[k]])) is not None:
                        hit[there[rows], k] = False
                met = hit.astype(np.float64)
                near[rows] += met @ weight[columns]
                # Members of this cell are counted in their own blocks.
                guests = home[columns] != cell
                gained = copies[rows] @ met[:, guests]
                yield pd.DataFrame({"a": ids[columns[guests]], "near": gained.astype(np.int64)})[gained > 0]
                # Every column joins its first member, and so does every other member that it meets.
                first, some = hit.argmax(axis=0), hit.any(axis=0)
                found = [(node[rows[f]], other) for f, other in zip(first[some], ids[columns[some]])]
                for f in np.unique(first[some]):
                    found += [(node[rows[f]], other) for other in node[rows[hit[:, some & (first == f)].any(axis=1)]]]
                needed = [(a, b) for a, b in found if groups.join(a, b)]
                if needed:
                    yield pd.DataFrame(needed, columns=["a", "b"])
        if members is not None and near.any():
            yield pd.DataFrame({"a": node, "near": near.astype(np.int64)})[near > 0]

    def shaped(cell, batches):
        for rows in links(cell, batches):
            yield rows.reindex(columns=["a", "b", "near"]).astype({"a": "int64", "b": "Int64", "near": "Int64"})
    return shaped


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """How distinct vectors are linked by a cosine of at least ``min_cosine``.

    ``vectors`` holds distinct, usable vectors of one length with their ``node``
    id and ``copies``. Rows with b are links (a, b) that connect the groups;
    rows with near add to the number of vectors, copies included, near to a.
    """
    spark = vectors.sparkSession
    rows = vectors.count()
    if rows < 2:
        return spark.createDataFrame([], "a long, b long, near long")
    pivots = spark.sparkContext.broadcast(_pivots(vectors, rows))
    return _links_in_cells(_assign(vectors, pivots, float(np.sqrt(2 - 2 * min_cosine))), min_cosine)


def _links_in_cells(placed: DataFrame, min_cosine: float) -> DataFrame:
    """``vector_links`` from each cell's own vectors and its guests."""
    own = F.col("home") == F.col("cell")
    counts = placed.where(own).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    sized = placed.join(F.broadcast(counts), "cell")  # one row per pivot or vector length at most
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    columns = ["home", "node", "copies", "vector"]
    members = sized.where(own).select("cell", block.alias("block"), F.lit(True).alias("member"), *columns, "visits")
    beside = sized.select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                          F.lit(False).alias("member"), *columns, F.lit(None).cast("array<int>").alias("visits"))
    both = members.unionByName(beside)
    # Sorting puts the members first; the group then streams through in batches.
    ordered = both.repartition(F.col("cell"), F.col("block")).sortWithinPartitions("cell", "block", F.desc("member"))
    return ordered.mapInPandas(_by_block(_compare(min_cosine)), "a long, b long, near long")


def _by_block(compare):
    """Feeds each run of equal (cell, block) to ``compare`` without holding it whole."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pieces():
            for batch in batches:
                if batch.empty:
                    continue
                key = batch["cell"].to_numpy().astype("int64") << 32 | batch["block"].to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
                for a, b in zip(cuts, cuts[1:]):
                    yield key[a], batch.iloc[a:b]
        stream = pieces()
        held = next(stream, None)
        while held is not None:
            key, following = held[0], []

            def same_block():
                part = held[1]
                while True:
                    yield part
                    after = next(stream, None)
                    if after is None or after[0] != key:
                        following.append(after)
                        return
                    part = after[1]
            yield from compare(int(key) >> 32, same_block())
            held = following[0]
    return run


def embedding_groups(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector its number of direct links, its group and whether it is the group's first.

    Null and zero vectors and those with null or non-finite components link
    with nothing; so do vectors of a length other than the others' they are
    compared with. Returns vec_id, n_links, component_id (smallest linked
    vec_id, itself included) and kept. Repeated ids count as further vectors
    of one entry; other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    good = rows.where(_usable("vector"))
    distinct = materialize(good.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
                           .where("node is not null"), "vectors")
    lengths = distinct.groupBy(F.size("vector").alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    lengths = materialize(lengths, "lengths")
    # Each length with few vectors is a cell of its own; one join serves them all.
    few = distinct.withColumn("cell", F.size("vector")).join(F.broadcast(lengths.where(F.col("n") <= CELL_VECTORS)), "cell")
    links = _links_in_cells(few.select("node", "copies", "vector", "cell", F.col("cell").alias("home"),
                                       F.lit(None).cast("array<int>").alias("visits")), min_cosine)
    for r in lengths.where(F.col("n") > CELL_VECTORS).collect():
        links = links.unionByName(vector_links(distinct.where(F.size("vector") == r.cell), min_cosine))
    links = materialize(links, "vector_links")
    linked = links.where("near is not null").groupBy(F.col("a").alias("node")).agg(F.sum("near").alias("near"))
    labels = component_labels(links.where("b is not null"), "a", "b")
    groups = distinct.join(linked, "node", "left").join(labels, "node", "left").select(
        "vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    found = good.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    alone = rows.where(~F.coalesce(_usable("vector"), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_table_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``embedding_groups`` of the embeddings table."""
    return embedding_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
