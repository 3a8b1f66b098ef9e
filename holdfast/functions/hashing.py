"""Seeded hashing of row keys for deterministic sampling, unaffected by partitioning or retries."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_column

SEED = 42
TEST_FRACTION = 0.2


def seeded_md5(key: Column | str, seed: int | str = SEED) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``, which is never null.

    Sorting by the digest gives a reproducible pseudorandom order.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), as_column(key).cast("string")))


def seeded_hash32(key: Column | str, seed: int | str = SEED) -> Column:
    """Return the first 32 bits of the key's seeded MD5 digest as a long."""
    return F.conv(F.substring(seeded_md5(key, seed), 1, 8), 16, 10).cast("long")


def is_held_out(
    key: Column | str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Flag about ``fraction`` of all keys as held out. Assignments are stable as the table grows."""
    if not 0 < fraction < 1:
        raise ValueError("The held-out share must lie between 0 and 1")
    return seeded_md5(key, seed) < f"{math.ceil(fraction * 16**8):08x}"


def get_split_name(held_out: Column) -> Column:
    """Return ``test`` for held-out rows and ``train`` otherwise."""
    return F.when(held_out, "test").otherwise("train")
