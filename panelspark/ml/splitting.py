"""Deterministic splits based on a hash of the row key, stable across clusters and as the table grows.

``randomSplit`` is not used because its result depends on how the rows are partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2


def _hash_key(key: str, seed: int) -> Column:
    """Hash the key to an integer below 2**32, using the first eight hex digits of the MD5 of ``<seed>:<key>``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test(key: str, fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return whether a row is in the test set, which holds approximately ``fraction`` of the keys."""
    return _hash_key(key, seed) < fraction * 2**32


def assign_fold(key: str, n_folds: int, seed: int = SEED) -> Column:
    """Return a row's 0-based cross-validation fold."""
    return F.pmod(_hash_key(key, seed), F.lit(n_folds))
