"""Licences in documents, found by digests of canonical text.

A text is brought to a canonical form: copyright lines go, letters become lower
case, equivalent spellings are made equal, and punctuation and white space
become single blanks.  The digest of the form is then looked up among those of
known licence texts, so a text matches only as a whole.  The texts looked up
are each document itself, its lines, and its runs of whole paragraphs: a licence
of many paragraphs is found inside a longer document, wherever blank lines
divide it.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.licence_texts import LICENCE_TEXTS
from quarry.llm.shingles import text_slices
from quarry.sources.tables import read_any

# Spellings that mean the same in licence texts, after punctuation became blanks.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
             ("copyright holder s", "copyright holders"), ("copyright owner", "copyright holder"), ("https ", "http "),
             ("per cent", "percent"), ("organisation", "organization")]
START = 3              # words by which the start of a known text is recognised
_COPYRIGHT_LINE = re.compile(r"^[^\S\n]*[\s*#/;-]*(?:copyright\b|\(c\)|©).*?(?:\d{4}|©|\(c\)).*$|^\s*all rights reserved\.?\s*$", re.M)
_NO_WORD = re.compile(r"[^\w\s]+")


def canonical_parts(text: str) -> tuple[list[str], list[str]]:
    """Canonical forms of a text's lines and paragraphs, without empty ones.

    Lines without letters and digits, and copyright lines, end a paragraph.
    """
    text = "\n".join(text.splitlines()).lower()
    legal = any(sign in text for sign in ("copyright", "(c)", "©", "all rights reserved"))
    if legal:
        text = _COPYRIGHT_LINE.sub("\n\n", text)
    spelled = legal or "licen" in text
    lines, paragraphs, open_lines = [], [], []
    for line in [*_NO_WORD.sub(" ", text.replace("_", " ")).split("\n"), ""]:
        if line := " ".join(line.split()):
            open_lines.append(line)
        elif open_lines:
            lines += open_lines
            paragraphs.append(" ".join(open_lines))
            open_lines = []
    if spelled:
        for old, new in SPELLINGS:
            lines = [line.replace(old, new) for line in lines]
            paragraphs = [paragraph.replace(old, new) for paragraph in paragraphs]
    return lines, paragraphs


def _start(text: str) -> str:
    return " ".join(text.split(" ", START)[:START])


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence``, ``digest``, ``start`` and ``length`` of each known text's canonical form (default: ``LICENCE_TEXTS``)."""
    forms = {(licence, " ".join(canonical_parts(text)[1])) for licence, text in texts or LICENCE_TEXTS}
    rows = [(licence, _digest(form), _start(form), len(form)) for licence, form in sorted(forms) if form]
    return spark.createDataFrame(rows, "licence string, digest string, start string, length int")


def _find(known: dict[str, list[str]], starts: set[str], lengths: set[int]):
    longest = max(lengths, default=0)

    def look(text: str) -> list[str]:
        return known.get(_digest(text), []) if len(text) in lengths else []

    def licences(text: str) -> tuple[list[str], list[str]]:
        lines, paragraphs = canonical_parts(text)
        found = {x for line in lines if _start(line) in starts for x in look(line)}
        for i, paragraph in enumerate(paragraphs):
            # a title may have fewer words than a start
            if _start(paragraph) not in starts and _start(" ".join(paragraphs[i:i + START])) not in starts:
                continue
            length = -1
            for j in range(i, len(paragraphs)):
                length += 1 + len(paragraphs[j])
                if length > longest:
                    break
                if length in lengths:
                    found.update(look(" ".join(paragraphs[i:j + 1])))
        whole = look(" ".join(paragraphs)) if found else []
        return sorted(set(whole)), sorted(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.string())
        for batch in batches:
            for part in text_slices(batch, 1):
                both = [licences(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array([b[k] for b in both], kind) for k in (0, 1))],
                                                 names=["id", "text_licences", "licences"])
    return run


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of every row: ``text_licences`` for the text as a whole, ``licences`` for any part of it.

    Both are sorted lists without repeats, empty if nothing matches; null and
    empty texts match nothing.  Rows are looked up on their own, so repeated
    and null ids are fine; other columns are ignored.  ``known`` comes from
    ``known_digests``; it has a row per known text and goes to every task.
    """
    digests, starts, lengths = defaultdict(list), set(), set()
    for licence, digest, start, length in known.select("licence", "digest", "start", "length").collect():
        digests[digest].append(licence)
        starts.add(start)
        lengths.add(length)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_find(dict(digests), starts, lengths), f"id {kind}, text_licences array<string>, licences array<string>")
            .withColumnRenamed("id", id_col))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences granted in each of ``documents``."""
    return find_licences(read_any(spark, data_dir, "documents"), known_digests(spark))
