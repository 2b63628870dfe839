"""Seeded, partitioning-independent ordering keys.

A row's position in a "random" order is the MD5 digest of ``'<seed>|<key>'``.
It depends only on the seed and the row's key, never on row order or on how
the data is partitioned, and any SQL engine with ``md5`` reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(key: str | Column, seed: int = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}|"), k.cast("string")))
