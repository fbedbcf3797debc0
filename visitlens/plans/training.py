"""Class-balanced classifiers: fitting, cross-validation, selection and saving.

A candidate is the encoder stages plus an MLlib classifier, fitted as one
``Pipeline`` so that every fit (each fold, the hold-out split, the final
refit) learns its own scaling statistics and category slots from its own
training rows. Rows are weighted by ``total / (2 * rows of their class)``,
recomputed for each fit (``largest_class``, ``rows of the largest class /
rows of the class``, is the other choice; the ratio is the same); evaluation
is never weighted. Scores describe finished visits: the hit features cover
the whole visit, the converting hit included.

Candidates:

* ``logistic_regression``: L2-penalised logistic regression with strength
  ``C = 1`` on the summed weighted loss. MLlib averages the loss over the
  weight total, so the penalty is ``regParam = 1 / (C * sum of weights)``.
* ``boosted_trees``: gradient-boosted trees of depth 6
  (:mod:`visitlens.operators.boosting`).
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.config import LABEL
from visitlens.operators.boosting import fit_side_by_side, tasks_for
from visitlens.operators.encoding import INDEX_SUFFIX, SCALED_SUFFIX, encoder_stages, feature_columns
from visitlens.operators.metrics import auc_by_group, class_weight_column, exact_auc
from visitlens.storage import exists, work_dir

log = logging.getLogger(__name__)

CANDIDATES = ("logistic_regression", "boosted_trees")
WEIGHT = "_weight"
SPLIT_COLUMNS = ("fold", "is_test")
PREDICTION_SCHEMA = "session_id string, client_id string, Prediction int, Probability_of_1 double"
PROBABILITY = "probability_of_one"


class NotConvergedError(RuntimeError):
    """The logistic solver stopped at its iteration limit."""


@dataclass(frozen=True)
class TrainingConfig:
    """Learner settings."""

    logistic_c: float = 1.0
    logistic_max_iter: int = 1000
    logistic_tol: float = 1e-6
    tree_depth: int = 6
    tree_count: int = 20
    tree_step: float = 0.1
    seed: int = 42
    folds: int = 4
    parallel_fits: int = 8
    class_weighting: str = "balanced"
    model_name: str = "Target action prediction model"
    author: str = "visitlens"
    version: int = 1


def fit_logistic(encoded: DataFrame, weight_total: float, cfg: TrainingConfig = TrainingConfig(), fits: int = 1):
    """Logistic regression fitted on stored rows with their label and weight.

    So many ``fits`` share the cores.
    """
    # Each of the many passes starts every task anew, so no fit has more of them than it needs.
    tasks = tasks_for(encoded, fits)
    model = LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        weightCol=WEIGHT,
        regParam=1.0 / (cfg.logistic_c * weight_total),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=cfg.logistic_max_iter,
        tol=cfg.logistic_tol,
    ).fit(encoded.select("features", LABEL, WEIGHT).coalesce(tasks))
    if model.summary.totalIterations >= cfg.logistic_max_iter:
        raise NotConvergedError(f"no minimum found within {cfg.logistic_max_iter} iterations")
    return model


def fit_classifiers(
    encoded: Sequence[DataFrame], name: str, weight_totals: Sequence[float], cfg: TrainingConfig = TrainingConfig()
) -> list:
    """The learner ``name`` fitted on each table of encoded rows with their label and weight."""
    if name == "logistic_regression":
        fits = min(len(encoded), cfg.parallel_fits)
        return _map(lambda pair: fit_logistic(*pair, cfg, fits), list(zip(encoded, weight_totals)), cfg.parallel_fits)
    if name == "boosted_trees":
        columns = encoded[0].columns
        return fit_side_by_side(
            encoded,
            [c for c in columns if c.endswith(SCALED_SUFFIX)],
            [c for c in columns if c.endswith(INDEX_SUFFIX)],
            LABEL,
            WEIGHT,
            depth=cfg.tree_depth,
            count=cfg.tree_count,
            step=cfg.tree_step,
        )
    raise ValueError(f"unknown candidate {name!r}")


def fit_encoders(train: DataFrame) -> PipelineModel:
    """Fit the encoders alone. Every column but ids, label and split marks is a feature."""
    return Pipeline(stages=encoder_stages(*feature_columns(train.schema, SPLIT_COLUMNS))).fit(train)


@dataclass(frozen=True)
class EncodedRows:
    """Stored training rows as the learners read them, their encoders and the sum of their weights."""

    encoders: PipelineModel
    rows: DataFrame
    weight_total: float


def encode(train: DataFrame, candidates: Sequence[str], cfg: TrainingConfig = TrainingConfig()) -> EncodedRows:
    """Fit encoders and class weights on ``train`` and store its rows once for all ``candidates``.

    Numbers are scaled, texts one-hot encoded; trees read category numbers instead.
    """
    encoders = fit_encoders(train)
    weight, total = class_weight_column(train, LABEL, cfg.class_weighting)
    encoded = encoders.transform(train.withColumn(WEIGHT, weight).withColumn(LABEL, F.col(LABEL).cast("double")))
    columns = [LABEL, WEIGHT]
    if "logistic_regression" in candidates:
        # Without the names of all categories, which each of the many passes would ship again.
        columns.append(F.col("features").alias("features", metadata={}))
    if "boosted_trees" in candidates:
        columns += [c for c in encoded.columns if c.endswith((SCALED_SUFFIX, INDEX_SUFFIX))]
    path = f"{work_dir(train.sparkSession, 'encoded')}/table"
    encoded.select(*columns).write.parquet(path)
    return EncodedRows(encoders, train.sparkSession.read.parquet(path), total)


def fit_encoded(encoded: Sequence[EncodedRows], name: str, cfg: TrainingConfig = TrainingConfig()) -> list[PipelineModel]:
    """Encoders with the learner ``name`` for each of ``encoded``, fitted side by side."""
    classifiers = fit_classifiers([e.rows for e in encoded], name, [e.weight_total for e in encoded], cfg)
    return [PipelineModel([*e.encoders.stages, classifier]) for e, classifier in zip(encoded, classifiers)]


def fit_candidate(train: DataFrame, name: str, cfg: TrainingConfig = TrainingConfig()) -> PipelineModel:
    """Fit encoders, class weights and the classifier on ``train``."""
    return fit_encoded([encode(train, [name], cfg)], name, cfg)[0]


def probability_of_one(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``probability_of_one``: the model's probability of class 1."""
    return _with_probability(model, df, df.columns, PROBABILITY)


def _with_probability(model, df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``columns`` of ``df`` and, as ``name``, the probability of class 1 that a fitted stage or pipeline gives."""
    scored = model.transform(df)
    both = F.col("probability")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        both = vector_to_array(both)
    return scored.select(*columns, both[1].alias(name))


def fit_and_score(train: DataFrame, name: str, cfg: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Fit on ``train`` and return its rows with ``session_id``, target and probability."""
    model = fit_candidate(train, name, cfg)
    scored = probability_of_one(model, train)
    return scored.select(
        "session_id", F.col(LABEL).cast("int").alias(LABEL), F.col(PROBABILITY).alias("probability")
    )


def _map(fn, items, parallel: int):
    if parallel <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(fn, items))


def _fold_models(
    folded: DataFrame, candidates: Sequence[str], cfg: TrainingConfig, whole: DataFrame | None = None
) -> tuple[list[int], dict[str, list[PipelineModel]]]:
    """The folds, and for each candidate the models fitted on all rows but a fold's.

    A model fitted on ``whole``, if given, follows. Side by side with the others it
    takes far less time than on its own afterwards.
    """
    folds = sorted(r["fold"] for r in folded.select("fold").distinct().collect())
    trains = [folded.where(F.col("fold") != fold) for fold in folds] + ([] if whole is None else [whole])
    encoded = _map(lambda train: encode(train, candidates, cfg), trains, cfg.parallel_fits)
    # One candidate after the other: each fills the cores, and trees wait for the slowest task at every level.
    return folds, {name: fit_encoded(encoded, name, cfg) for name in candidates}


def cross_validate(
    folded: DataFrame, candidates=CANDIDATES, cfg: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Held-out exact ROC-AUC per (candidate, fold).

    ``folded`` is the training table with a ``fold`` column. Each model is
    trained on the other folds only. The models of a candidate are fitted side
    by side, and the candidates of a fold share its encoded rows.
    """
    return _fold_aucs(_fold_scores(folded, *_fold_models(folded, candidates, cfg), cfg))


def _fold_scores(
    folded: DataFrame, folds: Sequence[int], models: dict[str, list[PipelineModel]], cfg: TrainingConfig
) -> DataFrame:
    """Every row with each ``candidate``'s probability by the model that has not seen its fold, stored.

    The candidates of a fold share its encoders, so its rows are encoded once.
    """
    path = work_dir(folded.sparkSession, "fold-scores")
    ids = ["session_id", "client_id", LABEL]

    def score(place: int) -> None:
        fitted = {name: of_folds[place].stages for name, of_folds in models.items()}
        encoders = PipelineModel(next(iter(fitted.values()))[:-1])
        scored = encoders.transform(folded.where(F.col("fold") == folds[place]))
        for name, stages in fitted.items():
            scored = _with_probability(stages[-1], scored, scored.columns, name)
        scored.unpivot(ids, list(fitted), "candidate", PROBABILITY).write.parquet(f"{path}/fold={folds[place]}")

    _map(score, range(len(folds)), cfg.parallel_fits)
    return folded.sparkSession.read.parquet(path)


def _fold_aucs(scored: DataFrame) -> DataFrame:
    """Exact ROC-AUC of each candidate on each fold, all from one pass over the scores."""
    part = F.struct("candidate", "fold").alias("part")
    sizes = {(r["candidate"], r["fold"]): r["count"] for r in scored.groupBy("candidate", "fold").count().collect()}
    aucs = auc_by_group(scored.select(part, PROBABILITY, LABEL), "part", PROBABILITY, LABEL).collect()
    rows = sorted((*r["part"], sizes[tuple(r["part"])], r["auc"]) for r in aucs)
    for row in rows:
        log.info("candidate %s fold %s: %s rows, auc %s", *row)
    return scored.sparkSession.createDataFrame(rows, "candidate string, fold int, held_out bigint, auc double")


def held_out_scores(
    folded: DataFrame, name: str, cfg: TrainingConfig = TrainingConfig(), refit: bool = False
) -> tuple[DataFrame, PipelineModel | None]:
    """Every row of ``folded`` with the probability that a model fitted on the other folds gives it.

    With ``refit``, the model fitted on all rows comes along.
    """
    folds, models = _fold_models(folded, [name], cfg, folded if refit else None)
    scored = [probability_of_one(m, folded.where(F.col("fold") == fold)) for fold, m in zip(folds, models[name])]
    return reduce(DataFrame.unionByName, scored), models[name][-1] if refit else None


def summarize(cv: DataFrame, candidates=CANDIDATES) -> DataFrame:
    """Mean and population standard deviation of the fold AUCs; flags the best.

    The highest mean wins; an earlier candidate wins a tie.
    """
    stats = {
        r["candidate"]: (r["mean_auc"], r["std_auc"])
        for r in cv.groupBy("candidate")
        .agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
        .collect()
    }
    best = None
    for c in candidates:
        mean = stats.get(c, (None, None))[0]
        if mean is not None and (best is None or mean > stats[best][0]):
            best = c
    rows = [(c, stats.get(c, (None, None))[0], stats.get(c, (None, None))[1], c == best) for c in candidates]
    return cv.sparkSession.createDataFrame(
        rows, "candidate string, mean_auc double, std_auc double, selected boolean"
    )


def holdout_evaluation(split: DataFrame, candidates=CANDIDATES, cfg: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Fit each candidate on rows with ``is_test`` false and score the rest. They share the encoded rows."""
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    counts = test.agg(F.count("*").alias("n"), F.sum(LABEL).alias("p")).collect()[0]

    encoded = encode(train, candidates, cfg)

    def run(name):
        (model,) = fit_encoded([encoded], name, cfg)
        auc = exact_auc(probability_of_one(model, test), PROBABILITY, LABEL)
        return (name, int(counts["n"]), int(counts["p"] or 0), auc)

    rows = _map(run, list(candidates), cfg.parallel_fits)
    return split.sparkSession.createDataFrame(
        rows, "candidate string, test_rows bigint, test_positives bigint, test_auc double"
    )


CARD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("roc_auc", T.DoubleType()),
    ]
)


@dataclass
class ModelBundle:
    """A fitted pipeline (encoders and classifier) with its card and feature state.

    ``held_out`` has the training rows' ids, label and fold with the probability that
    the same candidate, fitted on the other folds, gives them.
    """

    model: PipelineModel
    card: dict
    state_json: str
    held_out: DataFrame | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write model, state and card under ``path``, which must not exist yet.

        A list that the state keeps in a table is copied along.
        """
        self.model.write().save(f"{path}/model")
        state = json.loads(self.state_json)
        if table := state.get("major_cities_table"):
            state["major_cities_table"] = f"{path}/major_cities"
            spark.read.parquet(table).write.parquet(state["major_cities_table"])
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{path}/state")
        if self.held_out is not None:
            self.held_out.write.parquet(f"{path}/held_out")
        row = tuple(self.card[f.name] for f in CARD_SCHEMA.fields)
        spark.createDataFrame([row], CARD_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{path}/card")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        model = PipelineModel.load(f"{path}/model")
        card = spark.read.schema(CARD_SCHEMA).json(f"{path}/card").collect()[0].asDict()
        state = spark.read.schema("state string").json(f"{path}/state").collect()[0]["state"]
        held_out = f"{path}/held_out"
        return cls(model, card, state, spark.read.parquet(held_out) if exists(spark, held_out) else None)

    def card_frame(self, spark: SparkSession) -> DataFrame:
        row = tuple(self.card[f.name] for f in CARD_SCHEMA.fields)
        return spark.createDataFrame([row], CARD_SCHEMA)


def train_conversion_model(
    table: DataFrame,
    folded: DataFrame,
    state_json: str,
    cfg: TrainingConfig = TrainingConfig(),
) -> tuple[DataFrame, ModelBundle]:
    """Cross-validate the candidates and pick the one with the best mean AUC, fitted on all rows.

    Returns the per-candidate summary and the bundle of that model.
    """
    folds, models = _fold_models(folded, CANDIDATES, cfg, table)
    scored = _fold_scores(folded, folds, models, cfg)
    summary = summarize(_fold_aucs(scored)).cache()
    selected = summary.where("selected").collect()
    if not selected:
        raise ValueError("no candidate has a cross-validated ROC-AUC: a class is missing from the folds")
    best = selected[0]
    model = models[best["candidate"]][-1]
    card = {
        "name": cfg.model_name,
        "author": cfg.author,
        "version": cfg.version,
        "type": best["candidate"],
        "roc_auc": best["mean_auc"],
    }
    log.info("selected %s with mean ROC-AUC %.4f", best["candidate"], best["mean_auc"])
    held_out = scored.where(F.col("candidate") == best["candidate"]).drop("candidate")
    return summary, ModelBundle(model, card, state_json, held_out)


def predictions(model: PipelineModel, scoring: DataFrame) -> DataFrame:
    """``session_id, client_id, Prediction, Probability_of_1`` for every scoring row.

    ``Prediction`` is 1 exactly when the probability exceeds 0.5.
    """
    scored = probability_of_one(model, scoring)
    p = F.col(PROBABILITY)
    return scored.select(
        "session_id",
        "client_id",
        F.when(p > 0.5, 1).otherwise(0).cast("int").alias("Prediction"),
        p.cast("double").alias("Probability_of_1"),
    )


def card_json(card: dict) -> str:
    return json.dumps(card, sort_keys=True, default=lambda x: None if isinstance(x, float) and math.isnan(x) else x)
