"""Outlier quantiles, the strict training filter and the scoring cap."""

import pytest

from visitlens.operators import outliers as O
from visitlens.plans.features import require_rows


def test_quantile_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v bigint")
    assert O.quantile_thresholds(df, {"t": "v"}).collect()[0]["t"] == pytest.approx(9.79)


def test_drop_is_strict_and_drops_nulls(spark):
    df = spark.createDataFrame([(29, 1), (30, 1), (None, 1), (5, None)], "visit_number bigint, hit_range bigint")
    kept = O.drop_outliers(df, {"visit_number": 30.0, "hit_range": 84.0}).collect()
    assert [tuple(r) for r in kept] == [(29, 1)]


def test_clip_caps_and_keeps_nulls(spark):
    df = spark.createDataFrame([(30,), (31,), (500,), (None,)], "visit_number bigint")
    got = [r[0] for r in O.clip_outliers(df, {"visit_number": 30.0}).collect()]
    assert got == [30, 31, 31, None]


def test_empty_training_table_fails_clearly(spark):
    df = spark.createDataFrame([(5, 5)], "visit_number bigint, hit_range bigint")
    with pytest.raises(O.NoTrainingRowsError):
        require_rows(O.drop_outliers(df, {"visit_number": 5.0, "hit_range": 5.0}))


def test_feature_state_round_trip_and_six_key_file(spark, tmp_path):
    import json

    from visitlens.plans.features import FeatureState

    state = FeatureState(
        {"utm_source": ["a", "(none)"], "utm_medium": ["banner"], "utm_campaign": [], "utm_adcontent": ["x"],
         "device_brand": ["Apple", "(not set)"], "geo_country": ["Rúsia"], "geo_city": ["Gráur"]},
        30.0, 84.0,
    )
    state.save(spark, str(tmp_path / "saved"))
    assert FeatureState.load(spark, str(tmp_path / "saved")) == state
    single = tmp_path / "state.json"
    single.write_text(json.dumps(state.to_record(), indent=2))
    assert FeatureState.load(spark, str(single)) == state
