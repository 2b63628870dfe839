"""Order lines appended to the fact as they arrive on a stream.

Lines are de-duplicated on (order_id, item_id) with streaming state, joined
to the current order state and the product catalogue (stream-static inner
joins), and written per micro-batch into partition ``batch_id=<n>`` of the
fact with dynamic overwrite, so a replayed batch replaces its own output.
Lines with no order or no product are set aside, and tried again after every
run: an order may arrive later than its lines.
Progress and de-duplication state live in the checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.warehouse import FACT_COLUMNS, current_state
from quarry.session import cut_lineage
from quarry.sources.tables import read_table
from quarry.sources.versions import current_version, replace_tables
from quarry.streaming.order_upsert import FILES_PER_BATCH, _exists, feed_stream, stream_folder


def _tagged(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with their order and product, and ``reason``: what a line lacks, or null."""
    no_order, no_product = F.col("_o").isNull(), F.col("_p").isNull()
    return (lines.join(orders.withColumn("_o", F.lit(True)), "order_id", "left")
            .join(products.withColumn("_p", F.lit(True)), "product_id", "left")
            .withColumn("reason", F.when(no_order & no_product, "no_order_no_product")
                        .when(no_order, "no_order").when(no_product, "no_product")))


def _write_batch(batch: DataFrame, batch_id: int, orders: DataFrame, products: DataFrame, out: str) -> None:
    tagged = _tagged(batch, orders, products).withColumn("batch_id", F.lit(batch_id)).persist()
    for df, name in ((tagged.where("reason is null").select(*FACT_COLUMNS, "batch_id"), "fact"),
                     (tagged.where("reason is not null").select(*batch.columns, "reason", "batch_id"), "set_aside")):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(out, name)))
    tagged.unpersist()


def _known(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = current_state(read_table(spark, data_dir, "store_orders")).select(
        "order_id", F.col("shopper_id").alias("customer_id"), "store_id", "staff_id", "order_date")
    return orders, read_table(spark, data_dir, "products", ["product_id", "brand_id", "category_id"])


def settle_late_lines(spark: SparkSession, data_dir: str, out: str) -> None:
    """Try every line that was ever set aside again, and keep those that now have order and product.

    They are written as a whole to a new version of ``late``, so a repeated or
    broken run adds no line twice.
    """
    path = os.path.join(out, "set_aside")
    if _exists(spark, path):
        lines = spark.read.parquet(path).drop("reason", "batch_id")
        late = _tagged(lines, *_known(spark, data_dir)).where("reason is null").select(*FACT_COLUMNS)
        replace_tables(spark, os.path.join(out, "late"), {"fact": late})


def run_fact_append_stream(spark: SparkSession, data_dir: str, out: str, files_per_trigger: int = FILES_PER_BATCH,
                           available_now: bool = True):
    orders, products = _known(spark, data_dir)
    orders = cut_lineage(orders)      # settled once per run, not aggregated again for every batch
    lines = feed_stream(spark, data_dir, "order_lines", files_per_trigger).dropDuplicates(["order_id", "item_id"])
    writer = (lines.writeStream
              .foreachBatch(lambda df, bid: _write_batch(df, bid, orders, products, out))
              .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_fact(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "fact")
    if not _exists(spark, path):
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in [("order_id", "bigint"), ("item_id", "int"), ("product_id", "bigint"),
                                    ("brand_id", "bigint"), ("category_id", "bigint"), ("customer_id", "bigint"),
                                    ("store_id", "bigint"), ("staff_id", "bigint"), ("order_date", "date"),
                                    ("quantity", "int"), ("list_price", "decimal(10,2)"),
                                    ("discount", "decimal(4,2)")]))
    fact, late = spark.read.parquet(path).select(*FACT_COLUMNS), current_version(spark, os.path.join(out, "late"))
    return fact.unionByName(spark.read.parquet(f"{late}/fact")) if late else fact


def fact_stream_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume all order lines (resuming from the checkpoint); return the fact."""
    out = stream_folder(spark, "fact_stream", data_dir, out_dir)
    q = run_fact_append_stream(spark, data_dir, out)
    q.awaitTermination()
    settle_late_lines(spark, data_dir, out)
    return read_fact(spark, out)
