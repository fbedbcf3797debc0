"""Runnable jobs over a data folder.

Each job takes a SparkSession and a folder holding ``sessions.parquet``,
``hits.parquet``, ``new_sessions.parquet`` and ``new_hits.parquet`` and
returns a DataFrame. Jobs that learn something learn it from ``sessions``
and ``hits`` (the training period) and apply it to ``new_sessions`` and
``new_hits`` (the period to score). Jobs that write state or tables do so
under the shared checkpoint folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.config import CAMPAIGN_COLUMNS, MISSING_TOKENS, FeatureConfig
from visitlens.functions import expressions as X
from visitlens.operators import categories as C
from visitlens.operators import outliers as O
from visitlens.operators import quality as Q
from visitlens.operators import rollup as R
from visitlens.plans import clients as CL
from visitlens.plans import features as FT
from visitlens.plans import recommendations
from visitlens.plans import reports as RP
from visitlens.sources.readers import read_hits, read_sessions, tables
from visitlens.sources.schemas import HIT_FEATURE_COLUMNS
from visitlens.storage import checkpoint_root, new_export, work_dir

CFG = FeatureConfig()


def _t(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return tables(spark, data_dir)


# ---------------------------------------------------------------- ingestion


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows by column name in declared types, missing-value tokens as null."""
    return read_sessions(spark, f"{data_dir.rstrip('/')}/sessions.parquet", tokens=MISSING_TOKENS)


def ingest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rows by column name in declared types, missing-value tokens as null."""
    return read_hits(spark, f"{data_dir.rstrip('/')}/hits.parquet", tokens=MISSING_TOKENS)


def prune_hit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven hit columns the features use; the scan reads only those."""
    return _t(spark, data_dir)["hits"].select(*HIT_FEATURE_COLUMNS)


# ---------------------------------------------------------------- hit-level flags


def conversion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit with ``target`` 1 when its action is a goal action."""
    hits = _t(spark, data_dir)["hits"]
    return hits.select(
        "session_id",
        "hit_number",
        "event_action",
        X.conversion_flag("event_action", CFG.goal_actions).cast("int").alias("target"),
    )


def item_page_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit with ``is_car_page`` true when its path is a car page."""
    hits = _t(spark, data_dir)["hits"]
    return hits.select(
        "session_id",
        "hit_number",
        "hit_page_path",
        X.car_page_flag("hit_page_path", CFG.car_page_pattern).alias("is_car_page"),
    )


def item_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the car-page hits."""
    hits = _t(spark, data_dir)["hits"]
    return hits.where(X.car_page_flag("hit_page_path", CFG.car_page_pattern)).select(
        "session_id", "hit_number", "hit_page_path"
    )


def extract_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and model of each car-page hit."""
    return R.car_hits(_t(spark, data_dir)["hits"], CFG).select("session_id", "hit_number", "brand", "model")


def item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``brand model`` key of each car-page hit."""
    return R.car_hits(_t(spark, data_dir)["hits"], CFG).select("session_id", "hit_number", "full_model")


def ordered_item_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car-page hits sorted by session, then hit number (nulls last)."""
    return R.ordered_item_hits(_t(spark, data_dir)["hits"], CFG)


# ---------------------------------------------------------------- visit rollups


def session_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit labelled 1 when any of its hits is a goal action."""
    return R.session_label(_t(spark, data_dir)["hits"], CFG)


def session_saw_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit marked 1 when any of its hits is a car page."""
    return R.session_saw_item(_t(spark, data_dir)["hits"], CFG)


def session_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct cars each visit with a car page looked at."""
    return R.session_distinct_items(_t(spark, data_dir)["hits"], CFG)


def session_hit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of hit numbers per visit (largest minus smallest), not a hit count."""
    return R.session_hit_range(_t(spark, data_dir)["hits"])


def session_last_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and model of each visit's last car-page hit."""
    return R.session_last_item(_t(spark, data_dir)["hits"], CFG)


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit with label, car flag, hit range, last car and distinct cars."""
    return R.session_rollup(_t(spark, data_dir)["hits"], CFG)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, visiting sessions and converting sessions per car brand and model."""
    return R.item_popularity(_t(spark, data_dir)["hits"], CFG)


def labeled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows that have hits, with their conversion label."""
    t = _t(spark, data_dir)
    labels = R.session_label(t["hits"], CFG)
    return t["sessions"].select("session_id", "client_id").join(labels, "session_id", "inner")


def session_features_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit row with its hit features, defaults where there are none."""
    t = _t(spark, data_dir)
    rollup = R.session_rollup(t["hits"], CFG).drop("target")
    joined = R.attach_rollup(t["sessions"].select("session_id"), rollup, "left", CFG.item_default)
    return joined.select("session_id", "is_car_page", "hit_range", "brand", "model", "n_unique_cars")


def sessions_without_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with no hit: left out of training, scored with null hit features."""
    t = _t(spark, data_dir)
    return Q.sessions_without_hits(t["sessions"], t["hits"])


def orphan_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits that cannot be attached to a visit (null id or unknown visit), per id."""
    t = _t(spark, data_dir)
    return Q.orphan_hits(t["sessions"], t["hits"])


def duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit ids on more than one row, and how many different rows they have."""
    return Q.duplicate_sessions(_t(spark, data_dir)["sessions"])


def deduplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit id: the most complete of repeated or conflicting rows."""
    return Q.deduplicate_sessions(_t(spark, data_dir)["sessions"])


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct and unparseable values per column of the four logs."""
    return Q.column_quality_report(_t(spark, data_dir), CFG)


# ---------------------------------------------------------------- outlier bounds


def _labelled_bounds(t: dict[str, DataFrame]) -> DataFrame:
    """Visit rows with hits: visit number and hit range, before any filter."""
    ranges = R.session_hit_range(t["hits"])
    return t["sessions"].select("session_id", "visit_number").join(ranges, "session_id", "inner")


_BOUNDS = {"visit_number_threshold": "visit_number", "hit_range_threshold": "hit_range"}


def outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.99 quantiles of visit number and hit range over labelled visits."""
    return O.quantile_thresholds(_labelled_bounds(_t(spark, data_dir)), _BOUNDS, CFG.outlier_quantile)


def approx_outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 0.99 quantiles with rank error at most 1/10000."""
    return O.approx_quantile_thresholds(
        _labelled_bounds(_t(spark, data_dir)), _BOUNDS, CFG.outlier_quantile, 10000
    )


def _thresholds(labelled: DataFrame) -> dict[str, float]:
    row = O.quantile_thresholds(labelled, _BOUNDS, CFG.outlier_quantile).collect()[0]
    return {"visit_number": row["visit_number_threshold"], "hit_range": row["hit_range_threshold"]}


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled visits strictly below both thresholds; fails when none remains."""
    checkpoint_root(spark)
    labelled = _labelled_bounds(_t(spark, data_dir)).checkpoint(eager=True)
    kept = O.drop_outliers(labelled, _thresholds(labelled))
    return FT.require_rows(kept.select("session_id", "visit_number", "hit_range"))


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New visits with visit number and hit range capped at the learned bounds."""
    t = _t(spark, data_dir)
    bounds = _thresholds(_labelled_bounds(t))
    ranges = R.session_hit_range(t["new_hits"])
    new = t["new_sessions"].select("session_id", "visit_number").join(ranges, "session_id", "left")
    return O.clip_outliers(new, bounds).select("session_id", "visit_number", "hit_range")


# ---------------------------------------------------------------- category lists


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the seven list columns of the visits."""
    return C.value_counts(_t(spark, data_dir)["sessions"], CFG.list_columns, CFG)


def category_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value's share of the counted rows of its column."""
    return C.value_shares(C.value_counts(_t(spark, data_dir)["sessions"], CFG.list_columns, CFG))


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 of the campaign fields and brand, top 10 of country."""
    columns = [c for c in CFG.list_columns if c != "geo_city"]
    counts = C.value_counts(_t(spark, data_dir)["sessions"], columns, CFG)
    return C.top_k_values(counts, {c: CFG.top_k(c) for c in columns})


def approx_top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k lists from bounded-size frequency sketches (count error at most 0.05%)."""
    columns = [c for c in CFG.list_columns if c != "geo_city"]
    pairs = C.counted_values(_t(spark, data_dir)["sessions"], columns, CFG)
    return C.approx_top_k_values(pairs, {c: CFG.top_k(c) for c in columns})


def city_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities by frequency with running share; the major ones cover up to 90%."""
    counts = C.value_counts(_t(spark, data_dir)["sessions"], ["geo_city"], CFG)
    ranked = C.cumulative_share(counts, CFG.city_share)
    return ranked.select(
        F.col("value").alias("geo_city"), "n", "rank", "running_n", "running_share", "major"
    )


def fill_campaign_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign fields with null replaced by '(none)'."""
    sessions = _t(spark, data_dir)["sessions"]
    return C.fill_campaign_nulls(sessions.select("session_id", *CAMPAIGN_COLUMNS), CFG)


def _lists(t: dict[str, DataFrame]) -> dict[str, list[str]]:
    return C.learn_lists(t["sessions"], CFG)


def campaign_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four campaign fields bucketed to their 15 most frequent values."""
    t = _t(spark, data_dir)
    lists = _lists(t)
    cols = FT.campaign_columns(t["sessions"], lists, CFG)
    return t["sessions"].select("session_id", *[c.alias(n) for n, c in cols.items()])


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device category and browser, bucketed brand, inferred OS and resolution class."""
    t = _t(spark, data_dir)
    cols = FT.device_columns(_lists(t), CFG)
    return t["sessions"].select("session_id", *[c.alias(n) for n, c in cols.items()])


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country bucketed to the top 10 and city to the major cities; the rest 'other'."""
    t = _t(spark, data_dir)
    cols = FT.geo_columns(_lists(t), CFG)
    return t["sessions"].select("session_id", *[c.alias(n) for n, c in cols.items()])


def apply_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven lists learned on training visits replayed on new visits."""
    t = _t(spark, data_dir)
    lists = _lists(t)
    new = t["new_sessions"]
    cols = {
        **FT.campaign_columns(new, lists, CFG),
        "device_brand_new": FT.device_columns(lists, CFG)["device_brand_new"],
        **FT.geo_columns(lists, CFG),
    }
    return new.select("session_id", *[c.alias(n) for n, c in cols.items()])


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training and new visits whose value falls outside each learned list."""
    t = _t(spark, data_dir)
    return RP.vocabulary_coverage(t["sessions"], t["new_sessions"], _lists(t), CFG)


# ---------------------------------------------------------------- per-visit parsers


def infer_device_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating system, filled from brand and category where missing."""
    sessions = _t(spark, data_dir)["sessions"]
    return sessions.select(
        "session_id",
        X.infer_device_os("device_os", "device_brand", "device_category", CFG.android_brands).alias(
            "device_os_new"
        ),
    )


def resolution_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen resolution classed as low, medium, high or unknown by pixel count."""
    sessions = _t(spark, data_dir)["sessions"]
    return sessions.select(
        "session_id",
        "device_screen_resolution",
        X.resolution_class("device_screen_resolution", CFG.low_pixels, CFG.high_pixels).alias(
            "resolution_class"
        ),
    )


def visit_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of the visit from its time text; malformed text gives null."""
    sessions = _t(spark, data_dir)["sessions"]
    return sessions.select("session_id", "visit_time", X.visit_hour("visit_time").alias("visit_hour"))


def parse_visit_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit date parsed strictly; malformed or impossible dates give null."""
    sessions = _t(spark, data_dir)["sessions"]
    return sessions.select(
        "session_id", "visit_date", X.parse_visit_date("visit_date", CFG.date_format).alias("visit_day")
    )


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, month, weekday (Monday 0) and day of month of each visit."""
    sessions = _t(spark, data_dir)["sessions"]
    cols = FT.date_columns(CFG)
    return sessions.select("session_id", *[c.alias(n) for n, c in cols.items()])


# ---------------------------------------------------------------- feature tables


def training_table_and_state(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FT.FeatureState]:
    """Training table (a lazy plan) and the state learned on the way (lists and thresholds)."""
    t = _t(spark, data_dir)
    return FT.build_training_table(t["sessions"], t["hits"], CFG)


def learn_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the category lists and outlier thresholds, save them, and return them as read back."""
    t = _t(spark, data_dir)
    path = f"{work_dir(spark, 'state')}/feature_state"
    FT.learn_state(t["sessions"], t["hits"], CFG).save(spark, path)
    by_column = F.struct(*[F.col("top_15_ad_features")[c].alias(c) for c in CAMPAIGN_COLUMNS])
    saved = spark.read.schema(FT.STATE_SCHEMA).json(path)
    return saved.withColumn("top_15_ad_features", by_column)


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, write it and its feature state, and return it.

    The rows are read back from the written table, so later actions on the
    result start from storage instead of re-running the rollup. An empty
    table fails with a clear error, and no state is saved for it.
    """
    table, state = training_table_and_state(spark, data_dir)
    out = work_dir(spark, "training")
    table.write.mode("errorifexists").parquet(f"{out}/table")
    stored = FT.require_rows(spark.read.parquet(f"{out}/table"))
    state.save(spark, f"{out}/feature_state")
    return stored


def export_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table as a new version that supersedes earlier exports.

    ``current_export(spark, "training_features")`` of :mod:`visitlens.storage`
    gives the folder of the newest complete export. Earlier exports are left
    in place, never deleted.
    """
    table, _ = training_table_and_state(spark, data_dir)
    out = new_export(spark, "training_features")
    table.write.mode("errorifexists").parquet(out)
    return FT.require_rows(spark.read.parquet(out))


def prepare_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of new visits from the saved state: learn, save, load, replay."""
    t = _t(spark, data_dir)
    state = FT.learn_state(t["sessions"], t["hits"], CFG)
    path = f"{work_dir(spark, 'state')}/feature_state"
    state.save(spark, path)
    loaded = FT.FeatureState.load(spark, path)
    return FT.build_scoring_table(t["new_sessions"], t["new_hits"], loaded, CFG)


# ---------------------------------------------------------------- reports


def conversion_by_source_and_item_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate per bucketed traffic source and whether a car page was seen."""
    t = _t(spark, data_dir)
    lists = C.learn_lists(t["sessions"], CFG)
    flagged = t["sessions"].join(R.session_flags(t["hits"], CFG), "session_id", "inner")
    return RP.conversion_by_source_and_item_view(flagged, lists, CFG)


def conversion_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate of labelled visits by hour of day and weekday."""
    t = _t(spark, data_dir)
    labels = R.session_label(t["hits"], CFG)
    labelled = t["sessions"].join(labels, "session_id", "inner")
    return RP.conversion_by_hour_and_weekday(labelled, CFG)


def conversion_rate_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate for every value of each categorical training feature."""
    table, _ = training_table_and_state(spark, data_dir)
    return RP.conversion_rate_by_feature_value(table)


def conversion_by_visit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do returning visitors convert more? Conversion by visit-count band."""
    t = _t(spark, data_dir)
    labels = R.session_label(t["hits"], CFG)
    return RP.conversion_by_visit_number(t["sessions"].join(labels, "session_id", "inner"))


def daily_conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with hits, conversions and conversion rate per visit date."""
    t = _t(spark, data_dir)
    labels = R.session_label(t["hits"], CFG)
    return RP.daily_conversion_trend(t["sessions"].join(labels, "session_id", "inner"), CFG)


def conversion_by_device_and_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate of the training table by device category and inferred OS."""
    table, _ = training_table_and_state(spark, data_dir)
    return RP.conversion_rate(table, ["device_category", "device_os_new"])


def approx_distinct_clients_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per raw traffic source (relative error about 1%)."""
    sessions = _t(spark, data_dir)["sessions"]
    src = F.coalesce(F.col("utm_source"), F.lit(CFG.campaign_null)).alias("utm_source")
    return sessions.groupBy(src).agg(
        F.approx_count_distinct("client_id", 0.01).cast("bigint").alias("clients")
    )


def conversion_by_campaign_and_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate of the training table by bucketed campaign and medium."""
    table, _ = training_table_and_state(spark, data_dir)
    return RP.conversion_rate(table, ["utm_campaign", "utm_medium"])


def conversion_after_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a visit goes on to convert after each on-site action."""
    return RP.conversion_after_action(_t(spark, data_dir)["hits"], CFG)


def client_conversion_by_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and converting clients by the traffic source of their first visit."""
    t = _t(spark, data_dir)
    return RP.client_conversion_by_first_source(t["sessions"], R.session_label(t["hits"], CFG), CFG)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the new visits has moved from the training table."""
    t = _t(spark, data_dir)
    table, state = training_table_and_state(spark, data_dir)
    return RP.feature_drift(table, FT.build_scoring_table(t["new_sessions"], t["new_hits"], state, CFG))


# ---------------------------------------------------------------- clients and cars


def client_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about the client of every visit, old and new, from earlier days."""
    t = _t(spark, data_dir)
    return CL.client_history(t["sessions"].unionByName(t["new_sessions"]), t["hits"].unionByName(t["new_hits"]), CFG)


def rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per day and over 7 and 28 days, from daily summaries that the new period is added to."""
    t = _t(spark, data_dir)
    path = f"{work_dir(spark, 'daily-clients')}/table"
    for batch in ("sessions", "new_sessions"):
        CL.add_daily_clients(t[batch], path, CFG)
    return CL.rolling_audience(spark, path)


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions shared out among all traffic sources that led clients to them."""
    t = _t(spark, data_dir)
    return CL.channel_attribution(t["sessions"], t["hits"], CFG)


def recommend_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three more cars for each new visit, learned from earlier visits."""
    t = _t(spark, data_dir)
    return recommendations.recommend_cars(t["hits"], t["new_hits"], cfg=CFG)
