"""Streaming jobs over order files that the tests drop into a folder themselves.

All orders below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import StructType

from ordermart.sources.tables import RAW_SCHEMAS
from ordermart.streaming import orders as streams

D = dt.datetime


def _db_order(seq, day, shipped, loaded):
    return (seq, "AAAAA", 1, day, None, shipped, 1, 1.0, None, None, None, loaded, seq)


def _drop(spark, folder, name, rows):
    schema = StructType.fromDDL(RAW_SCHEMAS["db_orders"])
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_landing_survives_a_restart_without_loss_or_repeats(spark, tmp_path):
    incoming, landing, ckpt = str(tmp_path / "in"), str(tmp_path / "landed"), str(tmp_path / "ckpt")
    first = [_db_order(i, D(2006, 1, 1 + i), None, D(2006, 1, 2 + i)) for i in range(3)]
    # A row landed twice is repeated whole; both copies must land.
    second = [_db_order(3, D(2006, 2, 1), None, D(2006, 2, 2))] * 2
    _drop(spark, incoming, "batch_0000", first)
    streams.land_orders(streams.read_order_files(spark, f"{incoming}/*", "db_orders"), landing, ckpt) \
        .awaitTermination()
    _drop(spark, incoming, "batch_0001", second)
    streams.land_orders(streams.read_order_files(spark, f"{incoming}/*", "db_orders"), landing, ckpt) \
        .awaitTermination()
    # A third start with nothing new lands nothing more.
    streams.land_orders(streams.read_order_files(spark, f"{incoming}/*", "db_orders"), landing, ckpt) \
        .awaitTermination()
    landed = sorted(r.load_seq for r in spark.read.parquet(landing).collect())
    assert landed == [0, 1, 2, 3, 3]


def test_monthly_measures_count_rows_arriving_a_year_late(spark, tmp_path):
    incoming, table, ckpt = str(tmp_path / "in"), str(tmp_path / "by_month"), str(tmp_path / "ckpt")

    def start():
        db = streams.read_order_files(spark, f"{incoming}/*", "db_orders")
        return streams.publish_running_table(streams.monthly_delivery(db, None), table, ckpt)

    _drop(spark, incoming, "batch_0000", [_db_order(0, D(2006, 1, 5), D(2006, 1, 9), D(2006, 1, 6)),
                                          _db_order(1, D(2006, 3, 5), None, D(2006, 3, 6))])
    start().awaitTermination()
    late = [_db_order(2, D(2006, 1, 20), D(2006, 1, 25), D(2007, 2, 1)),
            _db_order(3, None, None, D(2007, 2, 1))]
    _drop(spark, incoming, "batch_0001", late)
    start().awaitTermination()
    got = {r.period: (r.total_orders, r.delivered, r.not_delivered) for r in spark.read.parquet(table).collect()}
    assert got == {"2006-01": (2, 2, 0), "2006-03": (1, 0, 1)}


def test_daily_counts(spark, tmp_path):
    incoming, table, ckpt = str(tmp_path / "in"), str(tmp_path / "by_day"), str(tmp_path / "ckpt")
    _drop(spark, incoming, "batch_0000", [_db_order(0, D(2006, 1, 5, 13, 30), None, D(2006, 1, 6)),
                                          _db_order(1, D(2006, 1, 5), D(2006, 1, 7), D(2006, 1, 6))])
    db = streams.read_order_files(spark, f"{incoming}/*", "db_orders")
    streams.publish_running_table(streams.daily_orders(db), table, ckpt).awaitTermination()
    got = {r.date: (r.orders, r.delivered) for r in spark.read.parquet(table).collect()}
    assert got == {dt.date(2006, 1, 5): (2, 1)}


def test_many_small_files_are_one_batch(spark, tmp_path):
    incoming, table, ckpt = str(tmp_path / "in"), str(tmp_path / "by_day"), str(tmp_path / "ckpt")
    for i in range(4):
        _drop(spark, incoming, f"batch_{i:04d}", [_db_order(i, D(2006, 1, 5), None, D(2006, 1, 6))])
    db = streams.read_order_files(spark, f"{incoming}/*", "db_orders")
    query = streams.publish_running_table(streams.daily_orders(db), table, ckpt)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [4]
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [(dt.date(2006, 1, 5), 4, 0)]
