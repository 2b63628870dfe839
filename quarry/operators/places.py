"""Matching of places with a gazetteer of any size, and of texts with many keywords.

A place matches an entry of its city when either contains the other.  Trying
every entry on every row grows with both, so places and entries meet in a join
instead: if one text contains another, it holds the other's first characters as
one of its own grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 6       # characters of a gram; shorter texts are looked up whole


def _within(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Pairs (``city``, ``inner``, ``outer``) of texts of one city where the second contains the first."""
    heads = inner.select("city", F.col("place").alias("inner"), F.substring("place", 1, GRAM).alias("gram"))
    length = F.length("place")
    grams = (outer.withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(GRAM), length))))
             .withColumn("at", F.explode(F.sequence(F.lit(1), length - F.col("size") + 1)))
             .select("city", F.col("place").alias("outer"), F.substring("place", F.col("at"), F.col("size")).alias("gram")).distinct())
    return heads.join(grams, ["city", "gram"]).where(F.contains("outer", "inner")).select("city", "inner", "outer")


def matching_places(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The distinct rows (``city``, ``place``) of ``places`` that contain a ``gazetteer`` entry of their city, or lie in one.

    Texts compare as given; null and empty ones match nothing.
    """
    places, entries = (t.select("city", "place").where("city is not null and place != ''").distinct() for t in (places, gazetteer))
    return (_within(entries, places).select("city", F.col("outer").alias("place"))
            .union(_within(places, entries).select("city", "inner")).distinct())


def keywords_found(rows: DataFrame, text: Column, keywords: Mapping[str, Sequence[str]], key: str, found: str = "found") -> DataFrame:
    """``key`` and ``found``, the sorted names whose keywords a text contains, ignoring case, also inside words.

    ``keywords`` lists the keywords of each name.  All are found in a single pass
    over the text, however many there are.  Null texts contain none.
    """
    names = sorted(keywords)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        of_word: dict[str, set[int]] = {}
        for number, name in enumerate(names):
            for word in keywords[name]:
                of_word.setdefault(word.lower(), set()).add(number)
        for word, numbers in of_word.items():
            automaton.add_word(word, numbers)
        automaton.make_automaton()
        for batch in batches:
            hits = [[names[n] for n in sorted(set().union(*(numbers for _, numbers in automaton.iter(text))))] if text and of_word else []
                    for text in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(hits, pa.list_(pa.string()))], names=[key, found])

    return (rows.select(key, F.lower(text).alias("_text"))
            .mapInArrow(search, f"`{key}` {dict(rows.dtypes)[key]}, `{found}` array<string>"))
