"""Deterministic hash-based sampling and splits, stable across retries, reruns and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 123
TRAIN_FRACTION = 0.6


def is_training(*keys: str, share: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Check whether a key belongs to the training split.

    The split uses the first 32 bits of the MD5 of ``seed:key[:key...]``, which any engine can reproduce.
    """
    digest = F.md5(
        F.concat_ws(":", F.lit(str(seed)), *(F.col(key).cast("string") for key in keys))
    )
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32 < share


def train_test_label(
    *keys: str, share: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return ``"train"`` or ``"test"`` according to :func:`is_training`."""
    return F.when(is_training(*keys, share=share, seed=seed), "train").otherwise("test")


def uniform_draw(*keys: Column | str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1). Cheap to compute and independent of the train/test split."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2**53
