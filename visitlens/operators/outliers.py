"""Outlier bounds: learned quantiles, a strict filter for training and a cap for scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class NoTrainingRowsError(ValueError):
    """Raised when the outlier filter leaves no row to train on."""


def quantile_thresholds(df: DataFrame, columns: dict[str, str], q: float = 0.99) -> DataFrame:
    """One row: the exact, linearly interpolated ``q`` quantile of each column.

    ``columns`` maps output name to input column; nulls are skipped. Spark's
    ``percentile`` combines value counts map-side, so memory follows the
    number of distinct values, which is small for these integer columns.
    """
    return df.agg(
        *[F.percentile(F.col(src), F.lit(q)).cast("double").alias(out) for out, src in columns.items()]
    )


def approx_quantile_thresholds(
    df: DataFrame, columns: dict[str, str], q: float = 0.99, accuracy: int = 10000
) -> DataFrame:
    """As :func:`quantile_thresholds` with a bounded rank error of ``1/accuracy``.

    Uses a mergeable quantile sketch of fixed size per task, so it suits
    continuous columns with many distinct values.
    """
    return df.agg(
        *[
            F.percentile_approx(F.col(src), F.lit(q), F.lit(accuracy)).cast("double").alias(out)
            for out, src in columns.items()
        ]
    )


def below_thresholds(thresholds: dict[str, float]) -> Column:
    """Strictly below every threshold; a null value fails the test."""
    cond = F.lit(True)
    for col, t in thresholds.items():
        cond = cond & F.coalesce(F.col(col) < F.lit(t), F.lit(False))
    return cond


def drop_outliers(df: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Training rows strictly below both thresholds (ties and nulls are dropped)."""
    return df.where(below_thresholds(thresholds))


def cap_value(col, threshold: float) -> Column:
    """Cap at ``floor(threshold) + 1``; nulls stay null (unlike ``least``)."""
    import math

    cap = math.floor(threshold) + 1
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > F.lit(cap), F.lit(cap).cast("bigint")).otherwise(c)


def clip_outliers(df: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Scoring rows with each column capped at its threshold; no row is dropped."""
    return df.withColumns({c: cap_value(c, t).cast("bigint") for c, t in thresholds.items()})
