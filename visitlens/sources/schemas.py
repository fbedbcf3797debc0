"""Declared schemas of the two raw logs. Ids stay text; nothing is inferred."""

from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("visit_date", T.StringType()),
        T.StructField("visit_time", T.StringType()),
        T.StructField("visit_number", T.LongType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_adcontent", T.StringType()),
        T.StructField("utm_keyword", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("device_brand", T.StringType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("device_screen_resolution", T.StringType()),
        T.StructField("device_browser", T.StringType()),
        T.StructField("geo_country", T.StringType()),
        T.StructField("geo_city", T.StringType()),
    ]
)

HITS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("hit_date", T.StringType()),
        T.StructField("hit_time", T.DoubleType()),
        T.StructField("hit_number", T.LongType()),
        T.StructField("hit_type", T.StringType()),
        T.StructField("hit_referer", T.StringType()),
        T.StructField("hit_page_path", T.StringType()),
        T.StructField("event_category", T.StringType()),
        T.StructField("event_action", T.StringType()),
        T.StructField("event_label", T.StringType()),
        T.StructField("event_value", T.StringType()),
    ]
)

# Hit columns the features read; the other four are pruned on load.
HIT_FEATURE_COLUMNS = (
    "session_id",
    "hit_date",
    "hit_number",
    "hit_type",
    "hit_page_path",
    "event_category",
    "event_action",
)

# Visit columns never used as features.
SESSION_UNUSED_COLUMNS = ("device_model", "utm_keyword")
