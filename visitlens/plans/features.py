"""The 21-feature tables for training and scoring, and the feature state.

Training learns seven category lists on all visit rows and two outlier
thresholds on the labelled visits, then keeps labelled visits strictly below
both thresholds. Scoring replays the saved state on new visits without
recounting anything, keeps every visit (also those without hits) and caps
the two bounded columns instead of dropping rows. Both paths share one
implementation of every feature.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.config import CAMPAIGN_COLUMNS, FeatureConfig
from visitlens.functions.expressions import (
    calendar_parts,
    infer_device_os,
    parse_visit_date,
    resolution_class,
    visit_hour,
)
from visitlens.operators.categories import StoredValues, bucket, keep_values, learn_lists
from visitlens.operators.outliers import (
    NoTrainingRowsError,
    clip_outliers,
    drop_outliers,
    quantile_thresholds,
)
from visitlens.operators.rollup import attach_rollup, session_rollup

# Column order of the training table; the scoring table omits ``target``.
TRAINING_COLUMNS = (
    "session_id",
    "client_id",
    "visit_number",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_adcontent",
    "device_category",
    "device_browser",
    "device_brand_new",
    "device_os_new",
    "resolution_class",
    "visit_hour",
    "visit_date_month",
    "visit_date_dayofweek",
    "visit_date_day",
    "geo_country_new",
    "geo_city_new",
    "is_car_page",
    "hit_range",
    "brand",
    "model",
    "n_unique_cars",
    "target",
)
SCORING_COLUMNS = TRAINING_COLUMNS[:-1]

# Feature-state keys of the bucketed output columns, and their input columns.
BUCKETED = {
    "utm_source": "utm_source",
    "utm_medium": "utm_medium",
    "utm_campaign": "utm_campaign",
    "utm_adcontent": "utm_adcontent",
    "device_brand_new": "device_brand",
    "geo_country_new": "geo_country",
    "geo_city_new": "geo_city",
}

# Saved feature state: one JSON object with these six keys (campaign lists by
# column, the brand, country and city lists, and the two thresholds).
STATE_SCHEMA = T.StructType(
    [
        T.StructField("top_15_ad_features", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("device_brand_top", T.ArrayType(T.StringType())),
        T.StructField("top_country", T.ArrayType(T.StringType())),
        T.StructField("major_cities", T.ArrayType(T.StringType())),
        T.StructField("visit_number_threshold", T.DoubleType()),
        T.StructField("hit_range_threshold", T.DoubleType()),
    ]
)


@dataclass
class FeatureState:
    """Learned category lists (by input column) and outlier thresholds.

    The list of cities may be a table, see :class:`StoredValues`.
    """

    lists: dict[str, list[str] | StoredValues] = field(default_factory=dict)
    visit_number_threshold: float | None = None
    hit_range_threshold: float | None = None

    @property
    def thresholds(self) -> dict[str, float]:
        return {"visit_number": self.visit_number_threshold, "hit_range": self.hit_range_threshold}

    def to_record(self) -> dict:
        """The state as the six-key record that is saved.

        A stored list of cities is named by a seventh key, ``major_cities_table``.
        """
        cities = self.lists.get("geo_city", [])
        stored = {"major_cities_table": cities.path} if isinstance(cities, StoredValues) else {}
        return stored | {
            "top_15_ad_features": {c: list(self.lists.get(c, [])) for c in CAMPAIGN_COLUMNS},
            "device_brand_top": list(self.lists.get("device_brand", [])),
            "top_country": list(self.lists.get("geo_country", [])),
            "major_cities": [] if stored else list(cities),
            "visit_number_threshold": self.visit_number_threshold,
            "hit_range_threshold": self.hit_range_threshold,
        }

    @classmethod
    def from_record(cls, rec: dict) -> "FeatureState":
        lists = {c: list(v or []) for c, v in (rec.get("top_15_ad_features") or {}).items()}
        lists["device_brand"] = list(rec.get("device_brand_top") or [])
        lists["geo_country"] = list(rec.get("top_country") or [])
        stored = rec.get("major_cities_table")
        lists["geo_city"] = StoredValues(stored) if stored else list(rec.get("major_cities") or [])
        return cls(lists, rec.get("visit_number_threshold"), rec.get("hit_range_threshold"))

    def to_json(self) -> str:
        return json.dumps(self.to_record())

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        return cls.from_record(json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as one JSON row at ``path``, which must not exist yet."""
        rec = self.to_record()
        row = spark.createDataFrame([tuple(rec[f.name] for f in STATE_SCHEMA.fields)], STATE_SCHEMA)
        cities = self.lists.get("geo_city")
        if isinstance(cities, StoredValues):
            in_order = F.sort_array(F.collect_list(F.struct("rank", "value")))["value"]
            row = row.withColumn("major_cities", cities.table().agg(in_order).scalar())
        row.coalesce(1).write.mode("errorifexists").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        """Read a saved state; a single JSON file with the six keys reads too."""
        saved = spark.read.schema(STATE_SCHEMA).option("multiLine", True).json(path)
        state = cls.from_record(saved.drop("major_cities").first().asDict(recursive=True))
        state.lists["geo_city"] = keep_values(saved.select(F.posexplode("major_cities").alias("rank", "value")))
        return state


def campaign_columns(sessions: DataFrame, lists: dict[str, list[str] | StoredValues], cfg: FeatureConfig) -> dict:
    """The four campaign fields: null becomes ``'(none)'``, then off-list values ``'other'``."""
    return {
        c: bucket(F.coalesce(F.col(c), F.lit(cfg.campaign_null)), lists.get(c, []), cfg.campaign_fallback)
        for c in CAMPAIGN_COLUMNS
    }


def device_columns(lists: dict[str, list[str] | StoredValues], cfg: FeatureConfig) -> dict:
    return {
        "device_category": F.col("device_category"),
        "device_browser": F.col("device_browser"),
        "device_brand_new": bucket("device_brand", lists.get("device_brand", []), cfg.brand_fallback),
        "device_os_new": infer_device_os(
            "device_os", "device_brand", "device_category", cfg.android_brands
        ),
        "resolution_class": resolution_class(
            "device_screen_resolution", cfg.low_pixels, cfg.high_pixels
        ),
    }


def date_columns(cfg: FeatureConfig) -> dict:
    day = parse_visit_date("visit_date", cfg.date_format)
    month, weekday, dom = calendar_parts(day)
    return {
        "visit_hour": visit_hour("visit_time").cast("int"),
        "visit_date_month": month.cast("int"),
        "visit_date_dayofweek": weekday.cast("int"),
        "visit_date_day": dom.cast("int"),
    }


def geo_columns(lists: dict[str, list[str] | StoredValues], cfg: FeatureConfig) -> dict:
    return {
        "geo_country_new": bucket("geo_country", lists.get("geo_country", []), cfg.geo_fallback),
        "geo_city_new": bucket("geo_city", lists.get("geo_city", []), cfg.geo_fallback),
    }


def session_features(
    sessions: DataFrame, lists: dict[str, list[str] | StoredValues], cfg: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Ids, visit number and the 15 visit-level features, one row per visit row.

    A single projection: no shuffle, and only the columns it reads are scanned.
    """
    cols = {
        "session_id": F.col("session_id"),
        "client_id": F.col("client_id"),
        "visit_number": F.col("visit_number"),
        **campaign_columns(sessions, lists, cfg),
        **device_columns(lists, cfg),
        **date_columns(cfg),
        **geo_columns(lists, cfg),
    }
    return sessions.select(*[c.alias(n) for n, c in cols.items()])


def learn_thresholds(labelled: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> dict[str, float]:
    row = quantile_thresholds(
        labelled,
        {"visit_number_threshold": "visit_number", "hit_range_threshold": "hit_range"},
        cfg.outlier_quantile,
    ).collect()[0]
    return {"visit_number": row["visit_number_threshold"], "hit_range": row["hit_range_threshold"]}


def labelled_features(
    sessions: DataFrame, hits: DataFrame, lists: dict[str, list[str] | StoredValues], cfg: FeatureConfig
) -> DataFrame:
    """Visits with hits, joined to their rollup, before the outlier filter."""
    feats = session_features(sessions, lists, cfg)
    return attach_rollup(feats, session_rollup(hits, cfg), "inner", cfg.item_default).select(
        *TRAINING_COLUMNS
    )


def learn_state(
    sessions: DataFrame, hits: DataFrame, cfg: FeatureConfig = FeatureConfig()
) -> FeatureState:
    """The feature state: seven category lists and two outlier thresholds.

    The thresholds need only visit number and hit range of the labelled
    visits, so hits are reduced to their hit-number spread (no path parsing)
    before the join.
    """
    from concurrent.futures import ThreadPoolExecutor

    from visitlens.operators.rollup import session_hit_range

    bounds = sessions.select("session_id", "visit_number").join(
        session_hit_range(hits), "session_id", "inner"
    )
    # The two learning jobs are independent; submitting them together keeps
    # the cluster busy while the smaller one finishes.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lists_job = pool.submit(learn_lists, sessions, cfg)
        bounds_job = pool.submit(learn_thresholds, bounds, cfg)
        lists, t = lists_job.result(), bounds_job.result()
    return FeatureState(lists, t["visit_number"], t["hit_range"])


def build_training_table(
    sessions: DataFrame,
    hits: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
    state: FeatureState | None = None,
) -> tuple[DataFrame, FeatureState]:
    """The labelled training table and the feature state learned on the way.

    Lists are learned on all visit rows; thresholds on the visits with hits
    (the inner join) before any filter. The thresholds need only the visit
    number and the hit-number spread, so they come from a narrow pass over
    two hit columns; the returned table is then a single lazy plan (one
    rollup shuffle of the hits, one join) filtered by the learned bounds,
    with nothing materialised in between.
    """
    if state is None:
        state = learn_state(sessions, hits, cfg)
    if state.visit_number_threshold is None or state.hit_range_threshold is None:
        raise NoTrainingRowsError("no labelled visit has a visit number and a hit range")
    labelled = labelled_features(sessions, hits, state.lists, cfg)
    return drop_outliers(labelled, state.thresholds), state


def require_rows(table: DataFrame) -> DataFrame:
    """Fail with a clear error when the training table is empty."""
    if table.isEmpty():
        raise NoTrainingRowsError(
            "no training row remains: every labelled visit is at or above an outlier threshold"
        )
    return table


def build_scoring_table(
    sessions: DataFrame,
    hits: DataFrame,
    state: FeatureState,
    cfg: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """One feature row per visit row, replaying ``state``; nothing is learned.

    Visits without hits keep null ``is_car_page`` and ``hit_range``; the two
    bounded columns are capped at ``floor(threshold) + 1``.
    """
    feats = session_features(sessions, state.lists, cfg)
    rollup = session_rollup(hits, cfg).drop("target")
    joined = attach_rollup(feats, rollup, "left", cfg.item_default)
    return clip_outliers(joined, state.thresholds).select(*SCORING_COLUMNS)
