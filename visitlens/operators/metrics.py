"""Class weights and exact ROC-AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.categories import ranked_running_sum


def class_weights(df: DataFrame, label: str = "target") -> DataFrame:
    """Per label value: rows, ``total / (2 * rows)`` and ``largest class / rows``."""
    counts = df.groupBy(label).agg(F.count("*").cast("bigint").alias("rows"))
    # One row per label value: a window over this small table is cheap.
    everything = Window.partitionBy()
    return counts.select(
        F.col(label).cast("int").alias(label),
        "rows",
        (F.sum("rows").over(everything) / (2 * F.col("rows"))).cast("double").alias("balanced_weight"),
        (F.max("rows").over(everything) / F.col("rows")).cast("double").alias("largest_class_weight"),
    )


def class_weight_column(df: DataFrame, label: str = "target", mode: str = "balanced") -> tuple[Column, float]:
    """A per-row weight expression and the weights' total over ``df``.

    ``balanced`` gives ``total / (2 * rows of the class)``; ``largest_class``
    gives ``rows of the largest class / rows of the class``. Both have the
    same ratio between classes. Counts the classes of ``df`` (one small
    aggregate reaching the driver).
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return F.lit(1.0), 0.0
    total, largest = sum(counts.values()), max(counts.values())
    weights = {}
    for value, n in counts.items():
        if mode == "balanced":
            weights[value] = total / (2.0 * n)
        elif mode == "largest_class":
            weights[value] = largest / float(n)
        else:
            raise ValueError(f"unknown class weighting {mode!r}")
    expr = None
    for value, w in weights.items():
        expr = F.when(F.col(label) == value, F.lit(w)) if expr is None else expr.when(F.col(label) == value, F.lit(w))
    return expr.otherwise(F.lit(1.0)), sum(counts[v] * w for v, w in weights.items())


def balanced_weight_column(df: DataFrame, label: str = "target") -> Column:
    """Each row's balanced class weight, ``total / (2 * rows of its class)``."""
    return class_weight_column(df, label, "balanced")[0]


def exact_auc(df: DataFrame, score: str, label: str = "target") -> float | None:
    """Exact, unweighted ROC-AUC of ``score`` against a 0/1 ``label``; ties count one half.

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores across the
    cluster and integrates the full curve, so no binning approximates it.
    Returns None when either class is absent.
    """
    data = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    counts = {r["label"]: r["n"] for r in data.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts.get(1.0) or not counts.get(0.0):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(data))


def feature_auc(df: DataFrame, features: Sequence[str], label: str = "target") -> DataFrame:
    """Exact AUC of each feature used alone as a score, nulls left out.

    Per feature the rows are reduced to (value, positives, negatives); the
    AUC is ``sum(pos_v * (neg_below_v + neg_v / 2)) / (P * N)``, with the
    negatives below each value from a running sum over that feature's
    distinct values only.
    """
    features = list(features)
    long = (
        df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).alias("_y"))
        .unpivot(["_y"], features, "feature", "value")
        .where(F.col("value").isNotNull())
    )
    per_value = long.groupBy("feature", "value").agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("_y") == 0, 1).otherwise(0)).alias("neg"),
    )
    below = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    credited = per_value.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    out = credited.groupBy("feature").agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_credit"),
    )
    auc = F.col("_credit") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))
    return out.select(
        "feature",
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), auc).cast("double").alias("auc"),
    )


def auc_by_group(df: DataFrame, group: str, score: str, label: str = "target") -> DataFrame:
    """Exact ROC-AUC (``auc``) of ``score`` within each ``group``; ties count one half.

    Rows are reduced to distinct scores, and the negatives below each come from
    one running sum over all groups, so no task sees a whole group. ``auc`` is
    null where a class is absent.
    """
    counted = df.groupBy(group, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"),
    )
    ranked = ranked_running_sum(counted, [F.col(group), F.col(score)], "neg")
    below = F.col("running") - F.col("neg")
    totals = ranked.groupBy(group).agg(
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
        F.min(below).alias("before"),
        F.sum(F.col("pos") * (below + F.col("neg") / 2)).alias("credit"),
    )
    auc = F.try_divide(F.col("credit") - F.col("p") * F.col("before"), F.col("p") * F.col("n"))
    return totals.select(group, auc.cast("double").alias("auc"))


def score_groups(scored: DataFrame, score: str, tie: str, label: str = "target", groups: int = 10) -> DataFrame:
    """Rows, conversions and mean score in ``groups`` equal parts of the order by falling score.

    Ties go by ``tie`` ascending. Sizes differ by at most one, larger parts
    first; parts without rows are left out. ``lift`` is a part's conversion rate
    against that of all rows. Ranks come from sorted ranges, so no task sorts
    the whole table.
    """
    ranked = ranked_running_sum(scored.select(score, tie, label), [F.desc(score), F.asc(tie)], label)
    rows, positives = scored.agg(F.count("*"), F.sum(label)).first()
    size, larger = divmod(rows, groups)
    head = larger * (size + 1)
    place = F.col("rank") - 1
    part = F.when(place < head, F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - head) / max(size, 1))
    )
    rate = F.sum(label) / F.count("*")
    return ranked.groupBy((part + 1).cast("int").alias("decile")).agg(
        F.count("*").alias("sessions"),
        F.sum(label).cast("bigint").alias("conversions"),
        rate.alias("conversion_rate"),
        F.avg(score).alias("mean_probability"),
        (rate / F.lit(positives / rows if positives else None)).cast("double").alias("lift"),
    )
