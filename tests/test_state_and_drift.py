"""The saved feature state as a table, and the distance between two feature tables."""

import pytest

from visitlens.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from visitlens.plans import features, jobs, reports
from visitlens.sources.readers import tables


def test_saved_state_equals_the_learned_one(spark, small_dir):
    t = tables(spark, small_dir)
    expected = features.learn_state(t["sessions"], t["hits"]).to_record()
    (row,) = jobs.learn_feature_state(spark, small_dir).collect()
    assert row.asDict(recursive=True) == expected


def test_drift_of_known_distributions(spark):
    kinds = ", ".join([*(f"{c} int" for c in NUMERIC_FEATURES), *(f"{c} string" for c in CATEGORICAL_FEATURES)])

    def table(numbers, texts):
        rows = [(n,) * len(NUMERIC_FEATURES) + (t,) * len(CATEGORICAL_FEATURES) for n, t in zip(numbers, texts)]
        return spark.createDataFrame(rows, kinds)

    old = table([1, 1, 2, 2], ["a", "a", "b", "b"])
    new = table([2, 2, None, 2], ["a", "c", "c", None])
    found = {r.feature: tuple(r)[1:] for r in reports.feature_drift(old, new).collect()}
    assert all(found[c] == pytest.approx((0, 0.25, 0.5)) for c in NUMERIC_FEATURES)
    assert all(found[c] == pytest.approx((0, 0.25, 0.75)) for c in CATEGORICAL_FEATURES)
    assert {r.drift for r in reports.feature_drift(old, old).collect()} == {0}
    gone = table([None], ["a"])
    assert {r.drift for r in reports.feature_drift(old, gone).collect()} == {None, 0.5}


def test_drift_covers_every_feature(spark, small_dir):
    found = jobs.feature_drift(spark, small_dir).collect()
    assert {r.feature for r in found} == {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
    assert all(0 <= r.drift <= 1 for r in found)
