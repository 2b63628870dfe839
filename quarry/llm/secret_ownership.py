"""Secrets in texts, told apart by who holds them across the corpus.

Candidates are found by pattern in whole texts: the basic kinds, and forms that
need no keyword, such as private keys, service tokens and passwords in
addresses.  A value found so is also looked for where it stands alone.  A value that many owners hold
is an example copied from documentation; one that stays with few owners and
looks random is likely a live credential.  Values are hashed and counted by
distinct repositories and owners over all documents, before anything is joined
back, so a value in a third of all documents is no burden for one task.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import read_any

# Kind, pattern, group that holds the secret value, and its least length.
# A shorter value still uses up its match, so the length is checked afterwards.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# Kinds listed only where their value is live; the value ends the match.
MORE_KINDS = [
    ("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?", 0, 60),
    ("service", r"\b(?:gh[pousr]_|github_pat_|glpat-|[sr]k_live_|[sr]k_test_|xox[abeprs]-|AIza|npm_|hf_|sk-|SG\.|ASIA)[A-Za-z0-9_.-]*[A-Za-z0-9]", 0, 20),
    ("jwt", r"\beyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    ("address", r"://[^\s/:@]*:([^\s/@]+)(?=@)", 1, 6),
]
# A value that another text gives with its keyword, standing alone.  No match
# starts inside a word, so the pattern is tried once for each word.
ALONE = ("alone", r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9]", 0, 12)
# Every match has one of these in it; they are found much faster than the pattern.
SIGNS = {"assign": (":", "="), "access": ("AKIA",), "private_key": ("PRIVATE KEY-----",), "jwt": ("eyJ",), "address": ("://",)}
COMMON_OWNERS = 4          # a value held by so many owners is a copied example
MIN_CHARACTERS = 6         # different characters that a live-looking value has at least
PLACEHOLDER = "<secret>"

_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:string>"


def _matches(text: Column, pattern: str, group: int) -> Column:
    """All matches in order as structs: text before, the match, and the secret value if that is only a part of it."""
    found = {"match": 0} | ({"value": group} if group else {})
    return F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                        *[F.regexp_extract_all(text, F.lit(pattern), F.lit(at)).alias(name) for name, at in found.items()])


def find_spans(text: Column, kinds: list[tuple[str, str, int, int]] = KINDS) -> Column:
    """All secrets of a text: start and end (code points, end exclusive), kind and value.

    Ordered by start, then by kind as listed in ``kinds``.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def spans_of(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        def step(seen: Column, m: Column) -> Column:
            value = m["value" if group else "match"]
            begin = seen["at"] + F.length(m["before"])
            end = begin + F.coalesce(F.length(m["match"]), F.lit(0))
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                            F.lit(kind).alias("kind"), value.alias("value")).cast(_SPAN)
            spans = F.when(F.length(value) >= least, F.concat(seen["spans"], F.array(span)))
            return F.struct(end.alias("at"), spans.otherwise(seen["spans"]).alias("spans"))

        start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
        found = F.aggregate(_matches(text, pattern, group), start, step, lambda seen: seen["spans"])
        signs = [text.contains(sign) for sign in SIGNS.get(kind, ())]
        return F.when((reduce(or_, signs) if signs else F.lit(True)) & text.rlike(pattern), found).otherwise(none)

    found = [spans_of(rank, *kind) for rank, kind in enumerate(kinds)]
    return F.array_sort(F.concat(*found))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value hash the number of distinct ``repository`` and ``owner`` values that hold it."""
    pairs = candidates.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("_"))
    owners = pairs.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def _bare(value: Column) -> Column:
    """A value without the signs at its ends, as it is found standing alone."""
    return F.regexp_replace(value, r"^[^A-Za-z0-9]+|[^A-Za-z0-9]+$", "")


def _outside(spans: Column, others: Column) -> Column:
    """The spans that lie in none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] <= s["start"]) & (o["end"] >= s["end"])))


def scan_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
                 id_col: str = "doc_id", common_owners: int = COMMON_OWNERS) -> DataFrame:
    """The secrets of every row: ``spans``, ``more_spans``, and the values judged live (``live_values``).

    ``spans`` has all matches of ``KINDS``; ``more_spans`` has live values
    outside of them: those of ``MORE_KINDS``, and values that stand alone here
    but are found by pattern in some text.  ``n_live`` and ``n_example`` count a
    document's distinct values that are owner-specific and look random, or that
    ``common_owners`` or more owners hold.

    Null and empty texts have no spans.  A null owner or repository counts as
    one of its own.  Rows are scanned on their own, so repeated and null ids
    are fine; repeats add no owner.  Columns not named here are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
                    find_spans(text).alias("spans"), find_spans(text, MORE_KINDS).alias("more"), find_spans(text, [ALONE]).alias("words"))
        .withColumn("row", F.monotonically_increasing_id()))
    who = ["row", "repository", "owner"]
    by_pattern = (rows.where((F.size("spans") > 0) | (F.size("more") > 0))
                  .select(*who, F.explode(F.array_distinct(F.concat("spans.value", "more.value"))).alias("value"))
                  .withColumn("value", F.when(F.length(_bare(F.col("value"))) >= ALONE[3], _bare(F.col("value"))).otherwise(F.col("value"))))
    known = by_pattern.where(F.length("value") >= ALONE[3]).select("value").distinct()
    alone = rows.select(*who, F.explode("words").alias("word")).select(*who, "word.value", "word").join(known, "value", "left_semi")
    # the places of a value go along with it, so texts needn't be read again once it is known to be live
    candidates = cut_lineage(by_pattern.withColumn("word", F.lit(None).cast(_SPAN)).unionByName(alone)
                             .groupBy(*who, "value").agg(F.collect_list("word").alias("places"))
                             .withColumn("value_hash", F.sha2("value", 256)))
    random_looking = F.size(F.array_distinct(F.split("value", ""))) >= MIN_CHARACTERS
    judged = (
        candidates.join(ownership(candidates), "value_hash")
        .select("row", "value", "places", (F.col("owners") >= common_owners).alias("example"),
                ((F.col("owners") < common_owners) & random_looking).alias("live"))
        .groupBy("row").agg(F.count_if("live").alias("n_live"), F.count_if("example").alias("n_example"),
                            F.array_sort(F.collect_list(F.when(F.col("live"), F.col("value")))).alias("live_values"),
                            F.flatten(F.collect_list(F.when(F.col("live"), F.col("places")))).alias("alone")))
    none = F.array().cast(f"array<{_SPAN}>")
    found = (rows.drop("words").join(judged, "row", "left")
             .withColumn("live_values", F.coalesce("live_values", F.array().cast("array<string>")))
             .withColumn("more", _outside(F.filter("more", lambda s: F.array_contains("live_values", s["value"])
                                                   | F.array_contains("live_values", _bare(s["value"]))), F.col("spans")))
             .withColumn("alone", _outside(F.coalesce("alone", none), F.concat("spans", "more"))))
    return found.select(F.col("id").alias(id_col), "spans", F.array_sort(F.concat("more", "alone")).alias("more_spans"),
                        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example"), "live_values")


def redact(text: Column, live_values: Column) -> Column:
    """The text with every secret whose value is in ``live_values`` replaced by a placeholder."""
    def cleaned(pattern: str, group: int) -> Callable[[Column], Column]:
        def of(text: Column) -> Column:
            value = "value" if group else "match"
            parts = F.transform(_matches(text, pattern, group), lambda m: F.concat(
                m["before"], F.when(m["match"].isNull(), F.lit(""))
                .when(F.array_contains(live_values, m[value]) | F.array_contains(live_values, _bare(m[value])),
                      F.concat(m["match"].substr(F.lit(1), F.length(m["match"]) - F.length(m[value])), F.lit(PLACEHOLDER)))
                .otherwise(m["match"])))
            return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)
        return of

    for _, pattern, group, _ in [*MORE_KINDS, *KINDS, ALONE]:
        # as a lambda's variable the text is worked out once per kind, however often it is used
        text = F.transform(F.array(text), cleaned(pattern, group))[0]
    return text


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document by kind, their places, and how many are live or copied examples.

    ``spans`` lists the basic kinds and the live values outside of them by their
    start; counts by kind and ``base_sha256`` cover the basic kinds only.
    """
    found = scan_secrets(read_any(spark, data_dir, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind, *_ in KINDS]
    listed = span_list(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("spans", "more_spans"))).alias("spans"), "n_live", "n_example")
