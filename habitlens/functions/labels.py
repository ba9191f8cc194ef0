"""Convert flags and scores to binary labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_flag(text: Column, negative_value: str = "no") -> Column:
    """Return 0.0 for an exact match of ``negative_value``, else 1.0, including for other spellings and null."""
    return F.when(text == negative_value, 0.0).otherwise(1.0)


def binarize_score(score: Column, threshold: float = 0.5) -> Column:
    """Return 1.0 if the score is strictly above the threshold, else 0.0."""
    return F.when(score > threshold, 1.0).otherwise(0.0)
