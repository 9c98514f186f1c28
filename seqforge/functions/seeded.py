"""Seeded, reproducible hashes for shuffling and sampling.

The hash of a row is the first 15 hex digits of the MD5 of its seed, epoch and
key, read as a non-negative ``BIGINT``.  It depends on nothing but those
values, so a shuffle or sample is the same under any partitioning, on any
cluster, and can be recomputed by other engines from the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 16**15: the hash is uniform on [0, HASH_RANGE).
HASH_RANGE = 16 ** 15


def key_text(*parts) -> Column:
    """Pipe-joined text of the parts; dates render as YYYY-MM-DD."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def seeded_hash(*parts) -> Column:
    """Non-negative 60-bit hash of the given seed, epoch and key columns."""
    return F.conv(F.substring(F.md5(key_text(*parts)), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(*parts) -> Column:
    """A uniform number in [0, 1) derived from ``seeded_hash``."""
    return seeded_hash(*parts) / F.lit(float(HASH_RANGE))
