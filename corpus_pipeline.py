"""A training-corpus pipeline: screen, deduplicate, redact, mix and tokenise documents.

``STAGES`` lists the stages in order.  Each is a function of (spark, docs,
data_dir) that returns a DataFrame; ``run`` writes each result as Parquet and
reads it again as the next stage's documents.  All stages but the last return
the columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.cube_mix import mix_sources, word_count
from quarry.llm.minhash_dedup import near_duplicates
from quarry.llm.piece_bpe import encode_texts, vocabulary_model
from quarry.llm.secret_ownership import redact, scan_secrets
from quarry.llm.severity import fit_severity, score_severity
from quarry.session import job_folder, unique_name
from quarry.sources.tables import read_any

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that reach no toxicity grade; the model is fitted on the labelled ones.

    Documents with null or empty text are clean.
    """
    model = fit_severity(read_any(spark, data_dir, "documents"), read_any(spark, data_dir, "labels"))
    return score_severity(docs, model, keep=COLUMNS).where("not toxic").select(*COLUMNS)


def _text_digest() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles, similarity 0.8 or more).

    The one with the smallest id stays.  Different texts under one id are
    documents of their own: the first of them by digest keeps the id's place, the
    others come after all ids.  Of rows that repeat id and text, one stays.
    Documents without words or without an id have no duplicates and stay.
    """
    docs = docs.select(*COLUMNS)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min(_text_digest()).alias("first_digest")).where("rows > 1").drop("rows")
    if repeated.isEmpty():
        dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
        return docs.join(dropped, "doc_id", "left_anti")
    late = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("doc_id", _text_digest()), 2)
    other = F.col("first_digest").isNotNull() & (_text_digest() != F.col("first_digest"))
    keyed = docs.join(repeated, "doc_id", "left").withColumn("key", F.when(other, late).otherwise(F.col("doc_id").cast("bigint")))
    dropped = near_duplicates(keyed, id_col="key").where("not kept").select("key").distinct()
    rest = keyed.join(dropped, "key", "left_anti")
    once = rest.where("first_digest is not null").groupBy("key").agg(F.min(F.struct(*COLUMNS)).alias("row")).select("row.*")
    return rest.where("first_digest is null").select(*COLUMNS).union(once)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced; examples that many sources share stay."""
    # a text's live values don't depend on its row, so one row for each text has them all
    live = (scan_secrets(docs.withColumn("holder", _text_digest()), id_col="holder").where(F.size("live_values") > 0)
            .groupBy("holder").agg(F.first("live_values").alias("live_values")))
    text = F.when(F.col("live_values").isNotNull(), redact(F.col("text"), F.col("live_values"))).otherwise(F.col("text"))
    changed = F.when(F.col("live_values").isNotNull(), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return (docs.select(*COLUMNS).join(live, _text_digest() == F.col("holder"), "left")
            .withColumn("text", text).withColumn("n_chars", changed).select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them: none to three times each."""
    copies = (mix_sources(docs).where("copies > 0")
              .select(F.col("doc_id").alias("id"), F.col("source").alias("of"), "size", "copies"))
    return (docs.select(*COLUMNS, word_count(F.col("text")).alias("words"))
            .join(copies, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of"))
                  & (F.col("words") == F.col("size")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, token_ids (packed 32-bit integers)."""
    return encode_texts(docs, vocabulary_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in a new folder of the session's shared folder."""
    folder = job_folder(spark, unique_name("corpus_pipeline"))
    docs = read_any(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
