"""Runnable model jobs over a data folder (see :mod:`visitlens.plans.jobs`).

Training reads ``sessions`` and ``hits``; scoring reads ``new_sessions`` and
``new_hits`` with the saved feature state and model bundle. The training
table is written once to the shared checkpoint folder and read back, so
every fold and refit starts from storage rather than from the raw logs.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.config import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from visitlens.operators import encoding as E
from visitlens.operators import metrics as M
from visitlens.operators import sampling as S
from visitlens.operators.rollup import session_label
from visitlens.plans import features as FT
from visitlens.plans import training as TR
from visitlens.plans.jobs import CFG, training_table_and_state
from visitlens.sources.readers import read_hits, read_sessions, tables
from visitlens.storage import latest_version, new_export, new_version, stable_dir, work_dir

log = logging.getLogger(__name__)
TRAIN = TR.TrainingConfig()
#: Raise it when a change of features or learners puts saved models out of date.
MODEL_VERSION = 4


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back; fails if it has no rows."""
    out = f"{work_dir(df.sparkSession, name)}/table"
    df.write.mode("errorifexists").parquet(out)
    return FT.require_rows(df.sparkSession.read.parquet(out))


@contextmanager
def _cached(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` stored, and cached while learners go over it again and again.

    Its partitions are the file splits, which ``spark.sql.files.maxPartitionBytes``
    and ``spark.sql.files.minPartitionNum`` control.
    """
    stored = _stored(df, name).cache()
    try:
        yield stored
    finally:
        stored.unpersist()


# ---------------------------------------------------------------- encoding


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles and scale of each numeric feature over the training table."""
    table, _ = training_table_and_state(spark, data_dir)
    return E.robust_scale_table(table, NUMERIC_FEATURES)


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of each scoring row's categorical value among the training categories."""
    table, state = training_table_and_state(spark, data_dir)
    t = tables(spark, data_dir)
    scoring = FT.build_scoring_table(t["new_sessions"], t["new_hits"], state, CFG)
    return E.one_hot_slots(table, scoring, CATEGORICAL_FEATURES)


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring row encoded as one vector (as an array of doubles)."""
    table, state = training_table_and_state(spark, data_dir)
    table = _stored(table, "training")
    t = tables(spark, data_dir)
    scoring = FT.build_scoring_table(t["new_sessions"], t["new_hits"], state, CFG)
    encoder = E.encoder_pipeline(*E.feature_columns(table.schema)).fit(table)
    return encoder.transform(scoring).select("session_id", vector_to_array("features").alias("features"))


# ---------------------------------------------------------------- sampling and weights


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights balancing the two classes of the training table, both conventions."""
    table, _ = training_table_and_state(spark, data_dir)
    return M.class_weights(table, LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row assigned to one of four folds, stratified by label."""
    table, _ = training_table_and_state(spark, data_dir)
    return S.stratified_folds(table, TRAIN.folds, LABEL, TRAIN.seed).select("session_id", "target", "fold")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, stratified 70/30 split of the training rows."""
    table, _ = training_table_and_state(spark, data_dir)
    return S.stratified_holdout(table, "0.3", LABEL, TRAIN.seed).select("session_id", "target", "is_test")


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of each numeric feature used alone as the score."""
    table, _ = training_table_and_state(spark, data_dir)
    return M.feature_auc(table, NUMERIC_FEATURES, LABEL)


# ---------------------------------------------------------------- learners


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression fitted on the training table, with its scores."""
    table, _ = training_table_and_state(spark, data_dir)
    with _cached(table, "training") as stored:
        return TR.fit_and_score(stored, "logistic_regression", TRAIN)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced gradient-boosted trees of depth 6 fitted on the training table, with scores."""
    table, _ = training_table_and_state(spark, data_dir)
    with _cached(table, "training") as stored:
        return TR.fit_and_score(stored, "boosted_trees", TRAIN)


def _folds(table: DataFrame, cfg: TR.TrainingConfig) -> DataFrame:
    """The training table, stored first as the ranking reads it twice, with its folds."""
    return S.stratified_folds(_stored(table, "training"), cfg.folds, LABEL, cfg.seed)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC-AUC per fold for each candidate, encoders refitted inside each fold."""
    table, _ = training_table_and_state(spark, data_dir)
    with _cached(_folds(table, TRAIN), "folds") as folded:
        return TR.cross_validate(folded, TR.CANDIDATES, TRAIN)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate fitted on the 70% part of a stratified split and scored on the rest."""
    table, _ = training_table_and_state(spark, data_dir)
    split = S.stratified_holdout(_stored(table, "training"), "0.3", LABEL, TRAIN.seed)
    with _cached(split, "holdout") as stored:
        return TR.holdout_evaluation(stored, TR.CANDIDATES, TRAIN)


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of all data files under ``paths``: path, size and modification time of each."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    n, mixed = files.agg(
        F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha1(f"{n}:{mixed}".encode()).hexdigest()[:16]


def _select_and_fit(
    table: DataFrame, state: FT.FeatureState, cfg: TR.TrainingConfig
) -> tuple[DataFrame, TR.ModelBundle]:
    with _cached(_folds(table, cfg), "folds") as folded:
        return TR.train_conversion_model(folded.drop("fold"), folded, state.to_json(), cfg)


def train_and_save(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Cross-validate, select, refit and save a new bundle version; returns the summary and its path.

    The summary is written last, so a version folder with a complete summary
    holds a complete bundle.
    """
    table, state = training_table_and_state(spark, data_dir)
    summary, bundle = _select_and_fit(table, state, TRAIN)
    path = new_version(model_path(spark, data_dir))
    bundle.save(spark, path)
    summary.coalesce(1).write.mode("errorifexists").json(f"{path}/summary")
    return summary, path


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Registry folder of the models for these training logs and settings.

    Each training run adds a version folder; the newest complete one is used.
    """
    base = data_dir.rstrip("/")
    key = _fingerprint(spark, [f"{base}/sessions.parquet", f"{base}/hits.parquet"])
    settings = hashlib.sha1(repr((MODEL_VERSION, TRAIN, CFG)).encode()).hexdigest()[:12]
    return stable_dir(spark, f"models/{key}-{settings}")


def ensure_bundle(spark: SparkSession, data_dir: str) -> TR.ModelBundle:
    """The newest saved bundle for the training logs of ``data_dir``, training one if absent.

    Bundles are keyed by the identity of the training files and the settings, so
    a model is trained once per version of the logs and reused by every
    scoring run.
    """
    path = latest_version(spark, model_path(spark, data_dir), "summary/_SUCCESS")
    if path is None:
        _, path = train_and_save(spark, data_dir)
    return TR.ModelBundle.load(spark, path)


def train_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: mean and spread of the fold AUCs, and which one was selected."""
    summary, _ = train_and_save(spark, data_dir)
    return summary


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card of the saved model, as read back from the bundle."""
    bundle = ensure_bundle(spark, data_dir)
    return bundle.card_frame(spark)


def write_scores(scores: DataFrame, path: str) -> DataFrame:
    """``scores`` written as CSV at the new folder ``path`` and read back, ids unchanged."""
    exact = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    scores.write.mode("errorifexists").options(**exact).csv(path)
    reader = scores.sparkSession.read.schema(TR.PREDICTION_SCHEMA)
    # With a null mark that no id has, only unquoted empty fields are null; "" stays empty text.
    return reader.options(**exact, multiLine=True, nullValue="\0").csv(path)


def score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new visits with the saved bundle and write the scores as CSV.

    ``current_export(spark, "predictions")`` of :mod:`visitlens.storage` gives
    the folder of the newest scores. Returns the scores read back from the CSV,
    with ids as text.
    """
    bundle = ensure_bundle(spark, data_dir)
    log.info("model %s, stored ROC-AUC %s", bundle.card["type"], bundle.card["roc_auc"])
    state = FT.FeatureState.from_json(bundle.state_json)
    t = tables(spark, data_dir)
    scoring = FT.build_scoring_table(t["new_sessions"], t["new_hits"], state, CFG)
    return write_scores(TR.predictions(bundle.model, scoring), new_export(spark, "predictions"))


# ---------------------------------------------------------------- file-based jobs


def train_from_files(
    spark: SparkSession,
    sessions_path: str,
    hits_path: str,
    bundle_path: str,
    cfg: TR.TrainingConfig = TRAIN,
    features: FT.FeatureConfig = CFG,
) -> DataFrame:
    """Train on visit and hit logs (CSV or parquet) and save the bundle at ``bundle_path``.

    ``bundle_path`` must not exist yet: nothing is overwritten. Returns the
    per-candidate cross-validation summary.
    """
    sessions, hits = read_sessions(spark, sessions_path), read_hits(spark, hits_path)
    table, state = FT.build_training_table(sessions, hits, features)
    summary, bundle = _select_and_fit(table, state, cfg)
    bundle.save(spark, bundle_path)
    return summary


def score_files(
    spark: SparkSession,
    sessions_path: str,
    hits_path: str,
    bundle_path: str,
    output_path: str,
    features: FT.FeatureConfig = CFG,
) -> DataFrame:
    """Score visit and hit logs with a saved bundle into a CSV folder at ``output_path``.

    ``output_path`` must not exist yet: nothing is overwritten. Returns the
    scores read back from the CSV.
    """
    bundle = TR.ModelBundle.load(spark, bundle_path)
    log.info("model %s, stored ROC-AUC %s", bundle.card["type"], bundle.card["roc_auc"])
    state = FT.FeatureState.from_json(bundle.state_json)
    scoring = FT.build_scoring_table(read_sessions(spark, sessions_path), read_hits(spark, hits_path), state, features)
    return write_scores(TR.predictions(bundle.model, scoring), output_path)


def out_of_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved model ranks the later period: exact ROC-AUC on new visits with hits.

    Labels of new visits come from their own hits (any goal action), so the
    model trained on the training period is checked on a period it never
    saw. Visits without hits have no label and are left out.
    """
    bundle = ensure_bundle(spark, data_dir)
    state = FT.FeatureState.from_json(bundle.state_json)
    t = tables(spark, data_dir)
    scoring = FT.build_scoring_table(t["new_sessions"], t["new_hits"], state, CFG)
    labelled = scoring.join(session_label(t["new_hits"], CFG), "session_id", "inner")
    scored = TR.probability_of_one(bundle.model, labelled).select(LABEL, TR.PROBABILITY).cache()
    counts = scored.agg(F.count("*").alias("n"), F.sum(LABEL).alias("p")).collect()[0]
    auc = M.exact_auc(scored, TR.PROBABILITY, LABEL)
    scored.unpersist()
    row = (bundle.card["type"], int(counts["n"]), int(counts["p"] or 0), auc, bundle.card["roc_auc"])
    return spark.createDataFrame(
        [row], "candidate string, rows bigint, positives bigint, auc double, cross_validated_auc double"
    )
