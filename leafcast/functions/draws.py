"""Pseudorandom values that are deterministic across runs, task retries and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from leafcast.functions import sql


def uniform_draw(key_col: str, salt: str, seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) that depends only on the row's key, the salt and the seed.

    Different salts give independent values, so use one per purpose. If sampling and splitting shared
    a salt, a downsampled class would end up entirely in the training split.
    """
    hash_sql = (
        f"xxhash64({sql.literal(salt)}, {sql.literal(seed)}, {sql.identifier(key_col)})"
    )
    return expr(f"shiftrightunsigned({hash_sql}, 11) / {sql.literal(float(2**53))}")
