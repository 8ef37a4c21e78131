"""Gapless keys in landing order, however the landing positions are spread."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermart.operators.numbering import even_slices, number_by_position


def test_an_extreme_position_leaves_slices_even_and_keys_gapless(spark):
    rows = spark.range(5_000).selectExpr("id % 2 rank", "if(id = 7, 1000000000000000, id) seq", "1 + id % 3 weight")
    sizes = [r["count"] for r in even_slices(rows, "seq", 20, "slot").transform(rows).groupBy("slot").count().collect()]
    assert len(sizes) >= 19 and max(sizes) < 600
    got = number_by_position(rows, "rank", "seq", "weight", "key").orderBy("rank", "seq").collect()
    following = 1
    for r in got:
        assert r.key == following
        following += r.weight


def test_no_rows_and_equal_positions(spark):
    rows = spark.range(1).select(F.lit(1).alias("rank"), F.lit(5).alias("seq"), F.lit(2).alias("weight"))
    assert [r.key for r in number_by_position(rows, "rank", "seq", "weight", "key").collect()] == [1]
    assert number_by_position(rows.where("false"), "rank", "seq", "weight", "key").count() == 0
