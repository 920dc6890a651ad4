"""Keyed hash draws: reproducible pseudo-random integers per row.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on another
cluster size would pick different rows. A draw here depends only on the seed, a
salt naming the purpose and the row's key:

    draw(salt, key) = lo + h mod (hi - lo + 1)

where ``h`` is the unsigned integer of the first 8 hex digits of the MD5 of the
text ``<seed>:<salt>:<key>``. Different salts give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(seed: int, salt: str, key: Column) -> Column:
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw(seed: int, salt: str, key: Column, lo: int, hi: int) -> Column:
    """A reproducible integer in ``[lo, hi]`` for each row's key."""
    return F.lit(lo) + F.pmod(hash32(seed, salt, key), F.lit(hi - lo + 1))
