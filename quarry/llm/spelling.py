"""Spelling variants of words, grouped by similarity joins on asymmetric chunks.

Of two words that are one edit apart, the longer contributes all its positional
grams and the shorter two disjoint chunks, its halves.  One inserted, deleted or
replaced character touches only one half, so the other half is a gram of the
longer word, shifted by one place at most.  Spark joins halves with grams on
text, place and length; the edit distance of the pairs found is then checked.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6         # characters of a word that takes part
LEAST_COUNT = 5          # occurrences of a word that takes part
DOMINANCE = 5            # a variant's form occurs so many times as often

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """All runs of letters of a text in order, with A to Z in lower case; none for a null text."""
    found = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _halves(words: DataFrame) -> DataFrame:
    """Two disjoint chunks of each word, at the places where a word one edit away may hold them."""
    size = F.floor(F.col("length") / 2)
    chunks = F.array(F.struct(F.lit(1).alias("at"), F.substring("word", F.lit(1), size).alias("gram")),
                     F.struct((F.col("length") - size + 1).cast("int").alias("at"),
                              F.substring("word", F.col("length") - size + 1, size).alias("gram")))
    return (words.select("word", "n", "length", F.explode(chunks).alias("chunk"))
            # the other word is as long, or one longer
            .select("word", "n", "chunk.gram", "chunk.at", F.explode(F.array("length", F.col("length") + 1)).alias("other_length"))
            .withColumn("place", F.explode(F.sequence(F.greatest(F.col("at") - 1, F.lit(1)), F.col("at") + 1))))


def _grams(words: DataFrame) -> DataFrame:
    """All positional grams of each word, as long as the halves of words of its length or one less."""
    sizes = F.array_distinct(F.array(F.floor(F.col("length") / 2), F.floor((F.col("length") - 1) / 2)))
    return (words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("length").alias("other_length"),
                         F.explode(sizes).alias("size"))
            .withColumn("place", F.explode(F.sequence(F.lit(1), (F.col("other_length") - F.col("size") + 1).cast("int"))))
            .withColumn("gram", F.substring("other", F.col("place"), F.col("size"))))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) exactly one inserted, deleted or replaced character apart, in both directions.

    Words need two characters at least.  Returns ``word``, ``n``, ``other`` and ``other_n``.
    """
    words = words.select("word", "n", F.length("word").alias("length"))
    pairs = (_halves(words).join(_grams(words), ["gram", "place", "other_length"])
             .where((F.col("word") < F.col("other")) | (F.length("word") < F.col("other_length")))
             .where(F.levenshtein("word", "other", 1) == 1)
             .select("word", "n", "other", "other_n").distinct())
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word; the last one is the ``root``.

    Each step doubles the way, and a form is more frequent than its word, so few steps do.
    """
    ways = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = cut_lineage(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if ways.where("next is not null").isEmpty():
            return ways.select("word", "root")
        ways = ways.drop("next")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Frequent words, their near words, and the form that each is a variant of.

    ``occurrences`` has one row per word of the corpus.  Words of
    ``least_length`` characters and ``least_count`` occurrences take part.
    Returns ``word``, ``form`` (the most frequent word one edit away, the first
    in code-point order of equally frequent ones, if it occurs ``dominance``
    times as often; else null), ``root`` (the last word reached from form to
    form; the word itself without a form), ``n``, ``n_near`` (words one edit
    away) and ``form_n``.

    Null words are ignored, as are other columns; an empty table gives an empty
    result.  ``least_length`` is 2 at least.
    """
    words = cut_lineage(occurrences.where(F.length(word_col) >= max(2, least_length))
                        .groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("other_n")).alias("falling"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.falling") >= dominance * F.col("n")
    near = cut_lineage(near.select("word", "n_near", F.when(strong, F.col("best.form")).alias("form"),
                                   F.when(strong, -F.col("best.falling")).alias("form_n")))
    roots = _roots(near.where("form is not null"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
