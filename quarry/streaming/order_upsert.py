"""Current-state orders table kept up to date from the order-state feed.

The feed is read as a file stream.  Each micro-batch is reduced to the
newest row per order and written as its own partition of a change log
(``batch_id=<n>``) with dynamic partition overwrite, so a batch replayed
after a restart rewrites the same partition instead of appending twice.
The current-state table is the newest row per order over the log (an
aggregate with ``max_by``), so a late row with an older ``updated_at`` never
replaces newer state and exact repeats change nothing.  ``compact`` folds
the log into a snapshot that later reads start from.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.warehouse import current_state
from quarry.session import job_folder
from quarry.sources.tables import SCHEMAS

# Files that a micro-batch takes at most; each batch has a fixed cost, so few large ones are cheaper.
FILES_PER_BATCH = 1000
ORDER_COLUMNS = [c for c, _ in SCHEMAS["store_orders"]]


def _schema(name: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in SCHEMAS[name]))


def feed_stream(spark: SparkSession, data_dir: str, table: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A table's Parquet files read as a stream: one file, several, or a folder of them."""
    return (spark.readStream.schema(_schema(table)).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{data_dir.rstrip('/')}/{table}*.parquet"))


def stream_folder(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    tag = hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return out_dir or job_folder(spark, f"{job}_{tag}")


def upsert_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Write one micro-batch's newest row per order as partition ``batch_id``."""
    latest = current_state(batch).withColumn("batch_id", F.lit(batch_id))
    (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(log_path))


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Newest row per order over the snapshot (if any) and the change log."""
    log_path = os.path.join(table_path, "log")
    parts = []
    snap = os.path.join(table_path, "snapshot")
    if _exists(spark, snap):
        parts.append(spark.read.parquet(snap).select(*ORDER_COLUMNS))
    if _exists(spark, log_path):
        parts.append(spark.read.schema(_schema("store_orders").add("batch_id", "long"))
                     .parquet(log_path).select(*ORDER_COLUMNS))
    if not parts:
        return spark.createDataFrame([], _schema("store_orders"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return current_state(rows).select(*ORDER_COLUMNS)


def compact(spark: SparkSession, table_path: str) -> None:
    """Fold the snapshot and log into a new snapshot (log partitions stay)."""
    tmp = os.path.join(table_path, "snapshot_next")
    read_current(spark, table_path).write.mode("overwrite").parquet(tmp)
    spark.read.parquet(tmp).write.mode("overwrite").parquet(os.path.join(table_path, "snapshot"))


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def run_order_upsert_stream(spark: SparkSession, data_dir: str, table_path: str,
                            files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True):
    """Start the upsert stream; progress is kept in ``<table_path>/_checkpoint``."""
    log_path = os.path.join(table_path, "log")
    writer = (feed_stream(spark, data_dir, "store_orders", files_per_trigger).writeStream
              .foreachBatch(lambda df, bid: upsert_batch(df, bid, log_path))
              .option("checkpointLocation", os.path.join(table_path, "_checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def store_order_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume the whole feed (resuming from the checkpoint) and return the
    current-state orders table."""
    path = stream_folder(spark, "store_orders_current", data_dir, out_dir)
    q = run_order_upsert_stream(spark, data_dir, path)
    q.awaitTermination()
    return read_current(spark, path)


def compact_order_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the current-state table up to date, fold its change log into a
    snapshot, and return the table read from the new snapshot."""
    path = stream_folder(spark, "store_orders_current", data_dir, out_dir)
    run_order_upsert_stream(spark, data_dir, path).awaitTermination()
    compact(spark, path)
    return spark.read.parquet(os.path.join(path, "snapshot")).select(*ORDER_COLUMNS)
