"""Order extracts that arrive as streams of Parquet files.

Three streaming jobs, each restartable from its checkpoint folder:

* ``land_orders`` appends every arriving batch to the raw orders table
  through Spark's file sink, whose commit log makes each batch land exactly
  once across stops and restarts.
* ``monthly_delivery`` and ``daily_orders`` keep delivery counts per order
  month or day current. They use no watermark on purpose: a row that arrives
  hundreds of days late still counts in its own month or day. The state holds
  one small row per month or day, so it stays bounded without one. Each
  trigger rewrites the complete result table, which makes a replayed batch
  harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordermart.functions.parsing import month_bucket, parse_workbook_datetime
from ordermart.sources.tables import RAW_SCHEMAS


# Bytes of Parquet files taken into one batch.
BATCH_BYTES = 1 << 30


def read_order_files(spark: SparkSession, path: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files of one raw order table, oldest file first.

    Every batch reads and writes the whole running result, so batches follow the
    size of what has arrived, not the number of files.
    """
    return (
        spark.readStream.schema(StructType.fromDDL(RAW_SCHEMAS[table]))
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .parquet(path)
    )


def land_orders(stream: DataFrame, landing_path: str, checkpoint: str) -> StreamingQuery:
    """Append every batch to the landing table; runs until the input is drained."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", landing_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _delivery_rows(db_stream: DataFrame | None, wb_stream: DataFrame | None) -> DataFrame:
    parts = []
    if db_stream is not None:
        parts.append(db_stream.select(
            F.col("orderdate").cast("timestamp_ntz").alias("orderdate"),
            F.col("shippeddate").isNotNull().cast("int").alias("delivered"),
        ))
    if wb_stream is not None:
        parts.append(wb_stream.select(
            parse_workbook_datetime("order_date").alias("orderdate"),
            parse_workbook_datetime("shipped_date").isNotNull().cast("int").alias("delivered"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("orderdate").isNotNull())


def monthly_delivery(db_stream: DataFrame | None, wb_stream: DataFrame | None) -> DataFrame:
    """Running delivery measures per order month over both order streams."""
    total = F.count(F.lit(1))
    delivered = F.sum("delivered")
    return (
        _delivery_rows(db_stream, wb_stream)
        .groupBy(month_bucket("orderdate").alias("period"))
        .agg(total.alias("total_orders"), delivered.cast("long").alias("delivered"))
        .withColumn("not_delivered", F.col("total_orders") - F.col("delivered"))
    )


def daily_orders(db_stream: DataFrame) -> DataFrame:
    """Running order and delivered counts per order day of the database stream."""
    return (
        _delivery_rows(db_stream, None)
        .groupBy(F.to_date("orderdate").alias("date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("delivered").cast("long").alias("delivered"))
    )


def publish_running_table(aggregate: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table_path`` equal to the aggregate's complete result; runs until drained."""

    def overwrite(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(overwrite)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
