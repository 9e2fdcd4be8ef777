"""Statistical column expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def fraction_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for small, aggregated reports."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(col), F.lit(0))


def area_under_curve(
    positives: str, negatives: str, cumulative_negatives: str
) -> Column:
    """Aggregate one row per distinct score into the exact ROC AUC, counting ties as half.

    ``cumulative_negatives`` counts the negatives at or below the row's score. The result is null
    unless both classes are present.
    """
    concordant_pairs = F.col(positives) * (
        F.col(cumulative_negatives) - F.col(negatives) / 2
    )
    return F.try_divide(
        F.sum(concordant_pairs), F.sum(positives).cast("double") * F.sum(negatives)
    )


def hash_bucket(salt: Column, key: str, num_buckets: int) -> Column:
    """Hash a salted key to a deterministic bucket in ``[0, num_buckets)``.

    Uses SHA-256 so that the assignment can be reproduced outside Spark.
    """
    digest = F.sha2(F.concat(salt, F.lit(":"), F.col(key)), 256)
    return (
        F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint") % num_buckets
    ).cast("int")
