"""Exact deduplication of documents as a stateful stream.

The documents are read as a stream of files.  Its state, kept on disk by the
RocksDB state store and never expired, holds one entry per text digest: how many
rows had it, the identifier of the row that stays, and where that row's text
lies (file and row number).  Files that arrive later are counted on top of the
same state.  Rows whose digest was seen more than once are then compared byte
by byte with the text at that place, so a digest that two texts share splits
into two groups.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, job_folder, unique_name
from quarry.sources.tables import table_path

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 200_000_000_000  # new files that one step of the stream takes; a restart repeats one step at most
HOT_SHARE = 1000           # a text with one in so many rows is joined by broadcast: there are at most so many

_GROUP = "struct<keep_id:bigint,copies:bigint,file:bigint,_1:bigint,row:bigint,_2:bigint>"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), digest(text).alias("digest"), text.alias("text"),
                       F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _grouped(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key the largest id, the number of rows, and the place of the row with that id."""
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    return rows.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"),
                                   F.max_by("file", order).alias("file"), F.max_by("row", order).alias("row"))


def index_texts(spark: SparkSession, source: str, state_dir: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Bring the state in ``state_dir`` up to date with the Parquet file or folder ``source``.

    Files read by an earlier call are not read again.
    """
    stream = spark.newSession()
    stream.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # without this each partition's store reserves several megabytes of disk, however small it is
    stream.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    stored = spark.read.parquet(source).select("doc_id", "text").schema
    # a stream takes a single file only by a pattern; this one matches the path alone
    path = source.rstrip("/")
    docs = (stream.readStream.schema(stored).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{path[:-1]}[{path[-1]}]"))
    (_grouped(_located(docs, digest), "digest").writeStream.outputMode("update").format("noop")
     .option("checkpointLocation", state_dir).trigger(availableNow=True).start().awaitTermination())


def text_groups(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state: ``digest``, ``keep_id``, ``copies``, and ``file`` and ``row`` of the text that stays."""
    return (spark.read.format("statestore").load(state_dir)
            .select("key.digest", F.col("value").cast(_GROUP).alias("value")).select("digest", "value.*").drop("_1", "_2"))


def _with_groups(rows: DataFrame, groups: DataFrame, hot: DataFrame) -> DataFrame:
    """Rows with the group of their digest, if any, as ``group``; rows of frequent texts are not gathered in one task."""
    def packed(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("digest").alias(f"{name}_digest"), F.struct("keep_id", "copies", "file", "row").alias(name))

    near = rows.join(F.broadcast(packed(hot, "hot")), F.col("digest") == F.col("hot_digest"), "left")
    # a longer key than any digest: spreads the rows that have their group already
    key = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.concat("digest", F.unhex(F.hex("row"))))
    # repeated digests grow with the corpus, so they are never broadcast
    return (near.withColumn("key", key).join(packed(groups, "cold").hint("shuffle_hash"), F.col("key") == F.col("cold_digest"), "left")
            .select(*rows.columns, F.coalesce("hot", "cold").alias("group")))


def exact_duplicates(spark: SparkSession, source: str, state_dir: str,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups of equal texts in the Parquet table ``source`` (columns ``doc_id`` and ``text``).

    Returns for every row ``doc_id``, ``digest``, ``keep_id`` (the largest id
    with the same text), ``group_size`` and ``kept``, true for one row of each
    group.  ``state_dir`` holds the state; a later call with the same folder
    reads only new files into it.

    * A null text counts as empty.  Texts are compared as they are.
    * Rows that repeat an id and its text are copies; one of them stays.  Rows
      with one id and different texts belong to different groups.
    * Null ids come before all others; a group without any id has a null ``keep_id``.
    * Other columns are ignored; an empty table gives an empty result.
    """
    index_texts(spark, source, state_dir, digest)
    repeated = cut_lineage(text_groups(spark, state_dir).where("copies > 1"))
    docs = _located(spark.read.parquet(source), digest)
    hot_size = docs.count() / HOT_SHARE
    hot, cold = repeated.where(F.col("copies") >= hot_size), repeated.where(F.col("copies") < hot_size)

    hits = _with_groups(docs, cold, hot).where("group is not null")
    texts = _grouped(hits, "digest", "text")
    split = cut_lineage(texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"))

    found = _with_groups(docs.drop("text"), cold, hot)
    if not split.isEmpty():
        own = texts.join(split, "digest", "left_semi").select(
            F.col("digest").alias("d"), F.col("text").alias("t"), F.struct("keep_id", "copies", "file", "row").alias("group"))
        apart = docs.join(own, (F.col("digest") == F.col("d")) & (F.col("text") == F.col("t")))
        found = found.join(split, "digest", "left_anti").unionByName(apart.select(*found.columns))
    here = (F.col("group.file") == F.col("file")) & (F.col("group.row") == F.col("row"))
    alone = F.col("group").isNull()
    return found.select("doc_id", "digest", F.when(alone, F.col("doc_id")).otherwise(F.col("group.keep_id")).alias("keep_id"),
                        F.coalesce("group.copies", F.lit(1)).cast("bigint").alias("group_size"), (alone | here).alias("kept"))


def corpus_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``, with the SHA-256 digest of each text."""
    found = exact_duplicates(spark, table_path(data_dir, "documents"), job_folder(spark, unique_name("exact_dedup")))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
