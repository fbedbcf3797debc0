"""Learners on a planted signal: probabilities, quality, persistence."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from visitlens.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from visitlens.operators.metrics import exact_auc
from visitlens.plans import training as TR


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up training rows: conversion follows hit_range and the source."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        hit_range = rng.randint(0, 60)
        source = rng.choice(["a", "b", "c", None])
        p = 0.05 + 0.6 * (hit_range > 35) + 0.2 * (source == "a")
        target = 1 if rng.random() < p else 0
        row = {c: rng.randint(0, 5) for c in NUMERIC_FEATURES}
        row.update({c: rng.choice(["x", "y"]) for c in CATEGORICAL_FEATURES})
        row.update(hit_range=hit_range, utm_source=source, visit_hour=None if i % 50 == 0 else row["visit_hour"])
        rows.append((f"s{i}", f"c{i}", target, *[row[c] for c in NUMERIC_FEATURES],
                     *[row[c] for c in CATEGORICAL_FEATURES]))
    schema = ", ".join(["session_id string", "client_id string", "target int"]
                       + [f"{c} bigint" for c in NUMERIC_FEATURES] + [f"{c} string" for c in CATEGORICAL_FEATURES])
    return spark.createDataFrame(rows, schema).cache()


CFG = TR.TrainingConfig(tree_count=10, parallel_fits=2)


@pytest.mark.parametrize("name", TR.CANDIDATES)
def test_planted_signal_is_learned(planted, name):
    scored = TR.fit_and_score(planted, name, CFG)
    probs = [r["probability"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert exact_auc(scored, "probability") > 0.75


def test_identical_features_get_identical_scores(planted):
    twice = planted.unionByName(planted.withColumn("session_id", F.concat(F.col("session_id"), F.lit("b"))))
    scored = TR.fit_and_score(twice, "logistic_regression", CFG)
    by_id = {r["session_id"]: r["probability"] for r in scored.collect()}
    assert all(abs(by_id[k] - by_id[k + "b"]) < 1e-12 for k in list(by_id) if not k.endswith("b"))


def test_logistic_fit_must_converge(planted):
    with pytest.raises(TR.NotConvergedError):
        TR.fit_candidate(planted, "logistic_regression", TR.TrainingConfig(logistic_max_iter=2))
