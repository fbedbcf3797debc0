"""DuckDB statements that state what each deterministic job returns.

They are an independent second statement of the jobs' semantics, used by the
tests: each runs over the views ``sessions``, ``hits``, ``new_sessions`` and
``new_hits`` and must return the same rows as the Spark job of the same
name. They are written for clarity, not speed, and are not used by the jobs.
"""

from __future__ import annotations

from visitlens.config import ANDROID_BRANDS, CAR_PAGE_PATTERN, GOAL_ACTIONS


def _in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


GOALS = _in_list(GOAL_ACTIONS)
ANDROID = _in_list(ANDROID_BRANDS)
PAT = CAR_PAGE_PATTERN
TIME_RE = "^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
DATE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
RES_RE = r"^\s*([+-]?[0-9]+)\s*x\s*([+-]?[0-9]+)\s*$"


def car_hits_cte(table: str = "hits", name: str = "car_hits") -> str:
    """Car-page hits with a session id, brand and model."""
    return f"""{name} AS (
  SELECT session_id, hit_number,
         regexp_extract(hit_page_path, '{PAT}', 1) AS brand,
         regexp_extract(hit_page_path, '{PAT}', 2) AS model
  FROM {table}
  WHERE regexp_matches(hit_page_path, '{PAT}'))"""


def rollup_cte(table: str = "hits", name: str = "rollup") -> str:
    """One row per non-null hit session id: the visit rollup."""
    return f"""{car_hits_cte(table, name + '_car')},
{name}_flags AS (
  SELECT session_id, hit_number,
         CASE WHEN event_action IN {GOALS} THEN 1 ELSE 0 END AS target,
         coalesce(regexp_matches(hit_page_path, '{PAT}'), false) AS car
  FROM {table} WHERE session_id IS NOT NULL),
{name}_base AS (
  SELECT session_id, max(target) AS target, max(car::INTEGER) AS is_car_page,
         max(hit_number) - min(hit_number) AS hit_range
  FROM {name}_flags GROUP BY session_id),
{name}_last AS (
  SELECT session_id, brand, model FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id
      ORDER BY (hit_number IS NULL) DESC, hit_number DESC, brand DESC, model DESC) AS rn
    FROM {name}_car WHERE session_id IS NOT NULL) WHERE rn = 1),
{name}_cars AS (
  SELECT session_id, count(DISTINCT brand || ' ' || model) AS n_unique_cars
  FROM {name}_car WHERE session_id IS NOT NULL GROUP BY session_id),
{name} AS (
  SELECT b.session_id, b.target::INTEGER AS target, b.is_car_page::INTEGER AS is_car_page,
         b.hit_range::BIGINT AS hit_range, l.brand, l.model, c.n_unique_cars::BIGINT AS n_unique_cars
  FROM {name}_base b LEFT JOIN {name}_last l USING (session_id)
  LEFT JOIN {name}_cars c USING (session_id))"""


COUNTS_CTE = """counted AS (
  SELECT 'utm_source' AS column_name, coalesce(utm_source, '(none)') AS value FROM sessions
  UNION ALL SELECT 'utm_medium', coalesce(utm_medium, '(none)') FROM sessions
  UNION ALL SELECT 'utm_campaign', coalesce(utm_campaign, '(none)') FROM sessions
  UNION ALL SELECT 'utm_adcontent', coalesce(utm_adcontent, '(none)') FROM sessions
  UNION ALL SELECT 'device_brand', device_brand FROM sessions WHERE device_brand IS NOT NULL
  UNION ALL SELECT 'geo_country', geo_country FROM sessions WHERE geo_country IS NOT NULL
  UNION ALL SELECT 'geo_city', geo_city FROM sessions WHERE geo_city IS NOT NULL),
counts AS (SELECT column_name, value, count(*)::BIGINT AS n FROM counted GROUP BY column_name, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rank
  FROM counts),
city_running AS (
  SELECT value, n, rank,
         sum(n) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_n,
         sum(n) OVER () AS total
  FROM ranked WHERE column_name = 'geo_city')"""

LISTS_CTE = (
    COUNTS_CTE
    + """,
lists AS (
  SELECT column_name, value FROM ranked
  WHERE column_name IN ('utm_source', 'utm_medium', 'utm_campaign', 'utm_adcontent', 'device_brand')
    AND rank <= 15
  UNION ALL SELECT column_name, value FROM ranked WHERE column_name = 'geo_country' AND rank <= 10
  UNION ALL SELECT 'geo_city', value FROM city_running WHERE running_n * 10 <= total * 9)"""
)


def bucket(expr: str, column: str, fallback: str) -> str:
    return (
        f"CASE WHEN {expr} IN (SELECT value FROM lists WHERE column_name = '{column}') "
        f"THEN {expr} ELSE '{fallback}' END"
    )


def campaign(col: str, table: str = "") -> str:
    ref = f"{table}.{col}" if table else col
    return bucket(f"coalesce({ref}, '(none)')", col, "other")


DEVICE_OS = f"""coalesce(device_os, CASE
    WHEN device_brand = 'Apple' AND coalesce(device_category = 'desktop', false) THEN 'Macintosh'
    WHEN device_brand = 'Apple' THEN 'iOS'
    WHEN device_brand IN {ANDROID} AND NOT coalesce(device_category = 'desktop', false) THEN 'Android'
    ELSE '(not set)' END)"""

_W = f"TRY_CAST(regexp_extract(device_screen_resolution, '{RES_RE}', 1) AS BIGINT)"
_H = f"TRY_CAST(regexp_extract(device_screen_resolution, '{RES_RE}', 2) AS BIGINT)"
_P = f"({_W}::HUGEINT * {_H}::HUGEINT)"
RESOLUTION = f"""CASE
    WHEN NOT coalesce(regexp_matches(device_screen_resolution, '{RES_RE}'), false) THEN 'unknown'
    WHEN {_W} IS NULL OR {_H} IS NULL THEN 'unknown'
    WHEN {_P} > 9223372036854775807 OR {_P} < -9223372036854775808 THEN 'unknown'
    WHEN {_P} < 384000 THEN 'low'
    WHEN {_P} < 2073600 THEN 'medium'
    ELSE 'high' END"""


def _tp(i: int) -> str:
    return f"TRY_CAST(regexp_extract(visit_time, '{TIME_RE}', {i}) AS INTEGER)"


VISIT_HOUR = f"""CASE WHEN coalesce(regexp_matches(visit_time, '{TIME_RE}'), false)
    AND {_tp(1)} <= 23 AND {_tp(2)} <= 59 AND {_tp(3)} <= 59 THEN {_tp(1)} END"""

VISIT_DAY = f"""CASE WHEN coalesce(regexp_matches(visit_date, '{DATE_RE}'), false)
    THEN CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE) END"""

DATE_PARTS = f"""({VISIT_HOUR})::INTEGER AS visit_hour,
    month({VISIT_DAY})::INTEGER AS visit_date_month,
    (isodow({VISIT_DAY}) - 1)::INTEGER AS visit_date_dayofweek,
    day({VISIT_DAY})::INTEGER AS visit_date_day"""

SESSION_FEATURES = f"""session_id, client_id, visit_number,
    {campaign('utm_source')} AS utm_source,
    {campaign('utm_medium')} AS utm_medium,
    {campaign('utm_campaign')} AS utm_campaign,
    {campaign('utm_adcontent')} AS utm_adcontent,
    device_category, device_browser,
    {bucket('device_brand', 'device_brand', '(not set)')} AS device_brand_new,
    {DEVICE_OS} AS device_os_new,
    {RESOLUTION} AS resolution_class,
    {DATE_PARTS},
    {bucket('geo_country', 'geo_country', 'other')} AS geo_country_new,
    {bucket('geo_city', 'geo_city', 'other')} AS geo_city_new"""

LABELLED_CTE = f"""labelled AS (
  SELECT {SESSION_FEATURES.replace(chr(10), ' ')}, r.is_car_page, r.hit_range,
         coalesce(r.brand, '(not set)') AS brand, coalesce(r.model, '(not set)') AS model,
         coalesce(r.n_unique_cars, 0)::BIGINT AS n_unique_cars, r.target
  FROM sessions s JOIN rollup r USING (session_id)),
th AS (
  SELECT quantile_cont(visit_number, 0.99) AS vt, quantile_cont(hit_range, 0.99) AS ht FROM labelled)"""

TRAINING_CTE = f"""{LISTS_CTE},
{rollup_cte('hits', 'rollup')},
{LABELLED_CTE},
training AS (
  SELECT labelled.* FROM labelled, th WHERE visit_number < vt AND hit_range < ht)"""


def _cap(col: str, t: str) -> str:
    return f"CASE WHEN {col} > floor({t}) + 1 THEN (floor({t}) + 1)::BIGINT ELSE {col} END"


SCORING_CTE = f"""{TRAINING_CTE},
{rollup_cte('new_hits', 'new_rollup')},
scoring AS (
  SELECT session_id, client_id, {_cap('visit_number', 'vt')} AS visit_number,
    {SESSION_FEATURES.split('visit_number,', 1)[1].replace(chr(10), ' ')},
    r.is_car_page, {_cap('r.hit_range', 'ht')} AS hit_range,
    coalesce(r.brand, '(not set)') AS brand, coalesce(r.model, '(not set)') AS model,
    coalesce(r.n_unique_cars, 0)::BIGINT AS n_unique_cars
  FROM new_sessions s LEFT JOIN new_rollup r USING (session_id), th)"""

LABELS_CTE = f"""labels AS (
  SELECT session_id, max(CASE WHEN event_action IN {GOALS} THEN 1 ELSE 0 END)::INTEGER AS target
  FROM hits WHERE session_id IS NOT NULL GROUP BY session_id)"""

BOUNDS_CTE = """ranges AS (
  SELECT session_id, (max(hit_number) - min(hit_number))::BIGINT AS hit_range
  FROM hits WHERE session_id IS NOT NULL GROUP BY session_id),
bounds AS (SELECT s.session_id, s.visit_number, r.hit_range FROM sessions s JOIN ranges r USING (session_id)),
th AS (SELECT quantile_cont(visit_number, 0.99) AS vt, quantile_cont(hit_range, 0.99) AS ht FROM bounds)"""

SQL: dict[str, str] = {}

SQL["conversion_flag"] = f"""
SELECT session_id, hit_number, event_action,
       (CASE WHEN event_action IN {GOALS} THEN 1 ELSE 0 END)::INTEGER AS target
FROM hits"""

SQL["item_page_flag"] = f"""
SELECT session_id, hit_number, hit_page_path,
       coalesce(regexp_matches(hit_page_path, '{PAT}'), false) AS is_car_page
FROM hits"""

SQL["item_page_hits"] = f"""
SELECT session_id, hit_number, hit_page_path FROM hits
WHERE regexp_matches(hit_page_path, '{PAT}')"""

SQL["extract_item"] = f"""WITH {car_hits_cte()}
SELECT session_id, hit_number, brand, model FROM car_hits"""

SQL["item_key"] = f"""WITH {car_hits_cte()}
SELECT session_id, hit_number, brand || ' ' || model AS full_model FROM car_hits"""

SQL["ordered_item_hits"] = f"""WITH {car_hits_cte()}
SELECT session_id, hit_number, brand, model FROM car_hits WHERE session_id IS NOT NULL
ORDER BY session_id ASC, hit_number ASC NULLS LAST"""

SQL["prune_hit_columns"] = """
SELECT session_id, hit_date, hit_number, hit_type, hit_page_path, event_category, event_action
FROM hits"""

SQL["session_label"] = f"""WITH {LABELS_CTE} SELECT session_id, target FROM labels"""

SQL["session_saw_item"] = f"""
SELECT session_id, max(coalesce(regexp_matches(hit_page_path, '{PAT}'), false)::INTEGER)::INTEGER AS is_car_page
FROM hits WHERE session_id IS NOT NULL GROUP BY session_id"""

SQL["session_hit_range"] = """
SELECT session_id, (max(hit_number) - min(hit_number))::BIGINT AS hit_range
FROM hits WHERE session_id IS NOT NULL GROUP BY session_id"""

SQL["session_distinct_items"] = f"""WITH {car_hits_cte()}
SELECT session_id, count(DISTINCT brand || ' ' || model)::BIGINT AS n_unique_cars
FROM car_hits WHERE session_id IS NOT NULL GROUP BY session_id"""

SQL["session_last_item"] = f"""WITH {rollup_cte()}
SELECT session_id, brand, model FROM rollup_last"""

SQL["session_rollup"] = f"""WITH {rollup_cte()}
SELECT session_id, target, is_car_page, hit_range, brand, model, n_unique_cars FROM rollup"""

SQL["item_popularity"] = f"""WITH {car_hits_cte()}, {LABELS_CTE}
SELECT c.brand, c.model, count(*)::BIGINT AS hits, count(DISTINCT c.session_id)::BIGINT AS sessions,
       count(DISTINCT CASE WHEN l.target = 1 THEN c.session_id END)::BIGINT AS converting_sessions
FROM car_hits c LEFT JOIN labels l USING (session_id)
WHERE c.session_id IS NOT NULL GROUP BY c.brand, c.model"""

SQL["labeled_sessions"] = f"""WITH {LABELS_CTE}
SELECT s.session_id, s.client_id, l.target FROM sessions s JOIN labels l USING (session_id)"""

SQL["session_features_with_defaults"] = f"""WITH {rollup_cte()}
SELECT s.session_id, r.is_car_page, r.hit_range, coalesce(r.brand, '(not set)') AS brand,
       coalesce(r.model, '(not set)') AS model, coalesce(r.n_unique_cars, 0)::BIGINT AS n_unique_cars
FROM sessions s LEFT JOIN rollup r USING (session_id)"""

SQL["sessions_without_hits"] = """
SELECT session_id, client_id, visit_date FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.session_id = s.session_id)"""

SQL["orphan_hits"] = """
SELECT session_id, count(*)::BIGINT AS hits, min(hit_date) AS first_hit_date, max(hit_date) AS last_hit_date
FROM hits h
WHERE session_id IS NULL OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = h.session_id)
GROUP BY session_id"""

SQL["duplicate_sessions"] = """WITH full_rows AS (
  SELECT session_id, count(*) AS n FROM sessions
  GROUP BY session_id, client_id, visit_date, visit_time, visit_number, utm_source, utm_medium,
           utm_campaign, utm_adcontent, utm_keyword, device_category, device_os, device_brand,
           device_model, device_screen_resolution, device_browser, geo_country, geo_city)
SELECT session_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM full_rows GROUP BY session_id HAVING sum(n) > 1"""

SQL["outlier_thresholds"] = f"""WITH {BOUNDS_CTE}
SELECT vt::DOUBLE AS visit_number_threshold, ht::DOUBLE AS hit_range_threshold FROM th"""

SQL["drop_outliers"] = f"""WITH {BOUNDS_CTE}
SELECT session_id, visit_number, hit_range FROM bounds, th WHERE visit_number < vt AND hit_range < ht"""

SQL["clip_outliers"] = f"""WITH {BOUNDS_CTE},
new_ranges AS (
  SELECT session_id, (max(hit_number) - min(hit_number))::BIGINT AS hit_range
  FROM new_hits WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT s.session_id, {_cap('s.visit_number', 'vt')} AS visit_number, {_cap('r.hit_range', 'ht')} AS hit_range
FROM new_sessions s LEFT JOIN new_ranges r USING (session_id), th"""

SQL["category_value_counts"] = f"""WITH {COUNTS_CTE}
SELECT column_name, value, n FROM counts"""

SQL["category_value_shares"] = f"""WITH {COUNTS_CTE}
SELECT column_name, value, n, n::DOUBLE / sum(n) OVER (PARTITION BY column_name) AS share FROM counts"""

SQL["top_k_values"] = f"""WITH {COUNTS_CTE}
SELECT column_name, rank::INTEGER AS rank, value, n FROM ranked
WHERE (column_name IN ('utm_source', 'utm_medium', 'utm_campaign', 'utm_adcontent', 'device_brand') AND rank <= 15)
   OR (column_name = 'geo_country' AND rank <= 10)"""

SQL["city_cumulative_share"] = f"""WITH {COUNTS_CTE}
SELECT value AS geo_city, n, rank::INTEGER AS rank, running_n::BIGINT AS running_n,
       running_n::DOUBLE / total AS running_share, running_n * 10 <= total * 9 AS major
FROM city_running"""

SQL["fill_campaign_nulls"] = """
SELECT session_id, coalesce(utm_source, '(none)') AS utm_source, coalesce(utm_medium, '(none)') AS utm_medium,
       coalesce(utm_campaign, '(none)') AS utm_campaign, coalesce(utm_adcontent, '(none)') AS utm_adcontent
FROM sessions"""

SQL["campaign_features"] = f"""WITH {LISTS_CTE}
SELECT session_id, {campaign('utm_source')} AS utm_source, {campaign('utm_medium')} AS utm_medium,
       {campaign('utm_campaign')} AS utm_campaign, {campaign('utm_adcontent')} AS utm_adcontent
FROM sessions"""

SQL["infer_device_os"] = f"""SELECT session_id, {DEVICE_OS} AS device_os_new FROM sessions"""

SQL["resolution_class"] = f"""
SELECT session_id, device_screen_resolution, {RESOLUTION} AS resolution_class FROM sessions"""

SQL["visit_hour"] = f"""SELECT session_id, visit_time, ({VISIT_HOUR})::INTEGER AS visit_hour FROM sessions"""

SQL["parse_visit_date"] = f"""SELECT session_id, visit_date, {VISIT_DAY} AS visit_day FROM sessions"""

SQL["date_features"] = f"""SELECT session_id, {DATE_PARTS} FROM sessions"""

SQL["device_features"] = f"""WITH {LISTS_CTE}
SELECT session_id, device_category, device_browser,
       {bucket('device_brand', 'device_brand', '(not set)')} AS device_brand_new,
       {DEVICE_OS} AS device_os_new, {RESOLUTION} AS resolution_class
FROM sessions"""

SQL["geo_features"] = f"""WITH {LISTS_CTE}
SELECT session_id, {bucket('geo_country', 'geo_country', 'other')} AS geo_country_new,
       {bucket('geo_city', 'geo_city', 'other')} AS geo_city_new
FROM sessions"""

SQL["apply_vocabulary"] = f"""WITH {LISTS_CTE}
SELECT session_id, {campaign('utm_source')} AS utm_source, {campaign('utm_medium')} AS utm_medium,
       {campaign('utm_campaign')} AS utm_campaign, {campaign('utm_adcontent')} AS utm_adcontent,
       {bucket('device_brand', 'device_brand', '(not set)')} AS device_brand_new,
       {bucket('geo_country', 'geo_country', 'other')} AS geo_country_new,
       {bucket('geo_city', 'geo_city', 'other')} AS geo_city_new
FROM new_sessions"""


def _outside(expr: str, column: str) -> str:
    return (
        f"avg(CASE WHEN {expr} IN (SELECT value FROM lists WHERE column_name = '{column}') "
        f"THEN 0.0 ELSE 1.0 END)"
    )


def _coverage(table: str, label: str) -> str:
    parts = []
    for c in ("utm_source", "utm_medium", "utm_campaign", "utm_adcontent"):
        parts.append(f"SELECT '{c}' AS column_name, {_outside(f'coalesce({c}, {chr(39)}(none){chr(39)})', c)} AS {label} FROM {table}")
    for c in ("device_brand", "geo_country", "geo_city"):
        parts.append(f"SELECT '{c}' AS column_name, {_outside(c, c)} AS {label} FROM {table}")
    return "\n  UNION ALL ".join(parts)


SQL["vocabulary_coverage"] = f"""WITH {LISTS_CTE},
tr AS ({_coverage('sessions', 'train_fallback_share')}),
nw AS ({_coverage('new_sessions', 'new_fallback_share')})
SELECT column_name, train_fallback_share::DOUBLE AS train_fallback_share,
       new_fallback_share::DOUBLE AS new_fallback_share
FROM tr JOIN nw USING (column_name)"""

SQL["prepare_training_table"] = f"""WITH {TRAINING_CTE}
SELECT * FROM training"""

SQL["export_training_features"] = SQL["prepare_training_table"]

SQL["prepare_scoring_table"] = f"""WITH {SCORING_CTE}
SELECT * FROM scoring"""

SQL["conversion_by_source_and_item_view"] = f"""WITH {LISTS_CTE}, {rollup_cte()}
SELECT {campaign('utm_source', 's')} AS utm_source, r.is_car_page, count(*)::BIGINT AS sessions,
       sum(r.target)::BIGINT AS conversions, sum(r.target)::DOUBLE / count(*) AS conversion_rate
FROM sessions s JOIN rollup r USING (session_id)
GROUP BY 1, 2"""

SQL["conversion_by_hour_and_weekday"] = f"""WITH {LABELS_CTE},
d AS (SELECT s.*, l.target FROM sessions s JOIN labels l USING (session_id)),
f AS (SELECT ({VISIT_HOUR})::INTEGER AS visit_hour,
             (isodow({VISIT_DAY}) - 1)::INTEGER AS visit_date_dayofweek, target FROM d)
SELECT visit_hour, visit_date_dayofweek, count(*)::BIGINT AS sessions, sum(target)::BIGINT AS conversions,
       sum(target)::DOUBLE / count(*) AS conversion_rate
FROM f GROUP BY 1, 2"""

_CATEGORICAL = (
    "utm_source", "utm_medium", "utm_campaign", "utm_adcontent", "device_category", "device_browser",
    "device_brand_new", "device_os_new", "resolution_class", "geo_country_new", "geo_city_new",
    "brand", "model",
)

SQL["conversion_rate_by_feature_value"] = f"""WITH {TRAINING_CTE},
long AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {c} AS value, target FROM training" for c in _CATEGORICAL)})
SELECT feature, value, count(*)::BIGINT AS sessions, sum(target)::BIGINT AS conversions,
       sum(target)::DOUBLE / count(*) AS conversion_rate
FROM long GROUP BY feature, value"""

_SESSION_COLS = (
    "session_id", "client_id", "visit_date", "visit_time", "visit_number", "utm_source", "utm_medium",
    "utm_campaign", "utm_adcontent", "utm_keyword", "device_category", "device_os", "device_brand",
    "device_model", "device_screen_resolution", "device_browser", "geo_country", "geo_city",
)
_HIT_COLS = (
    "session_id", "hit_date", "hit_time", "hit_number", "hit_type", "hit_referer", "hit_page_path",
    "event_category", "event_action", "event_label", "event_value",
)
_INVALID = {
    "visit_date": f"({VISIT_DAY}) IS NULL",
    "visit_time": f"({VISIT_HOUR}) IS NULL",
    "device_screen_resolution": f"({RESOLUTION}) = 'unknown'",
}


def _profile(table: str, cols) -> str:
    parts = []
    for c in cols:
        invalid = (
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_INVALID[c]})::BIGINT"
            if c in _INVALID
            else "NULL::BIGINT"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
            f"(count(*) - count({c}))::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values, "
            f"{invalid} AS invalid FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


SQL["column_quality_report"] = "\nUNION ALL ".join(
    [
        _profile("sessions", _SESSION_COLS),
        _profile("hits", _HIT_COLS),
        _profile("new_sessions", _SESSION_COLS),
        _profile("new_hits", _HIT_COLS),
    ]
)


def sql_statement(name: str) -> str:
    """The DuckDB statement for the job ``name``."""
    return SQL[name].strip()


_NUMERIC = (
    "visit_number", "visit_hour", "visit_date_month", "visit_date_dayofweek", "visit_date_day",
    "is_car_page", "hit_range", "n_unique_cars",
)

_NUMERIC_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, target FROM training" for c in _NUMERIC
)

SQL["robust_scale"] = f"""WITH {TRAINING_CTE},
long AS ({_NUMERIC_LONG}),
q AS (SELECT feature, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q25,
             quantile_cont(value, 0.75) AS q75 FROM long WHERE value IS NOT NULL GROUP BY feature)
SELECT feature, median::DOUBLE AS median, q25::DOUBLE AS q25, q75::DOUBLE AS q75,
       (CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END)::DOUBLE AS scale
FROM q"""

SQL["class_weights"] = f"""WITH {TRAINING_CTE},
c AS (SELECT target, count(*) AS rows FROM training GROUP BY target)
SELECT target::INTEGER AS target, rows::BIGINT AS rows,
       (sum(rows) OVER () / (2.0 * rows))::DOUBLE AS balanced_weight,
       (max(rows) OVER () / rows::DOUBLE)::DOUBLE AS largest_class_weight
FROM c"""

# Brute force: every (positive, negative) pair of non-null values, ties worth one half.
SQL["feature_auc"] = f"""WITH {TRAINING_CTE},
long AS ({_NUMERIC_LONG}),
p AS (SELECT feature, value FROM long WHERE value IS NOT NULL AND target = 1),
n AS (SELECT feature, value FROM long WHERE value IS NOT NULL AND target = 0),
class_counts AS (
  SELECT feature, count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives
  FROM long WHERE value IS NOT NULL GROUP BY feature),
pairs AS (
  SELECT p.feature, sum(CASE WHEN p.value > n.value THEN 1.0 WHEN p.value = n.value THEN 0.5 ELSE 0.0 END) AS credit
  FROM p JOIN n USING (feature) GROUP BY p.feature)
SELECT c.feature, c.positives::BIGINT AS positives, c.negatives::BIGINT AS negatives,
       (CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pairs.credit / (c.positives * c.negatives) END)::DOUBLE AS auc
FROM class_counts c LEFT JOIN pairs USING (feature)"""

_CAT_LONG_TRAIN = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM training" for c in _CATEGORICAL)
_CAT_LONG_SCORE = " UNION ALL ".join(
    f"SELECT session_id, '{c}' AS feature, {c} AS value FROM scoring" for c in _CATEGORICAL
)

SQL["one_hot_indicators"] = f"""WITH {SCORING_CTE},
cats AS (
  SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST) - 1)::INTEGER AS slot
  FROM (SELECT DISTINCT feature, value FROM ({_CAT_LONG_TRAIN}))),
vals AS ({_CAT_LONG_SCORE})
SELECT v.session_id, v.feature, v.value, c.slot
FROM vals v LEFT JOIN cats c ON v.feature = c.feature AND v.value IS NOT DISTINCT FROM c.value"""

_NUM_STATS = ", ".join(
    f"min({c})::DOUBLE AS {c}_min, quantile_cont({c}, 0.5)::DOUBLE AS {c}_med, "
    f"(CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 THEN 1.0 "
    f"ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END)::DOUBLE AS {c}_scale"
    for c in _NUMERIC
)
_CAT_LISTS = ", ".join(
    f"(SELECT list(v ORDER BY v ASC NULLS LAST) FROM (SELECT DISTINCT {c} AS v FROM training)) AS {c}_cats"
    for c in _CATEGORICAL
)
_NUM_VECTOR = "[" + ", ".join(
    f"(coalesce(s.{c}::DOUBLE, st.{c}_min) - st.{c}_med) / st.{c}_scale" for c in _NUMERIC
) + "]::DOUBLE[]"
_CAT_VECTORS = ", ".join(
    f"list_transform(ct.{c}_cats, lambda x: CASE WHEN x IS NOT DISTINCT FROM s.{c} THEN 1.0 ELSE 0.0 END)::DOUBLE[]"
    for c in _CATEGORICAL
)

SQL["assembled_features"] = f"""WITH {SCORING_CTE},
stats AS (SELECT {_NUM_STATS} FROM training),
cats AS (SELECT {_CAT_LISTS})
SELECT s.session_id, list_concat({_NUM_VECTOR}, {_CAT_VECTORS}) AS features
FROM scoring s, stats st, cats ct"""

SQL["conversion_by_visit_number"] = f"""WITH {LABELS_CTE}
SELECT CASE WHEN visit_number BETWEEN 1 AND 1 THEN '1' WHEN visit_number BETWEEN 2 AND 3 THEN '2-3'
            WHEN visit_number BETWEEN 4 AND 10 THEN '4-10' WHEN visit_number BETWEEN 11 AND 30 THEN '11-30'
            WHEN visit_number > 30 THEN '>30' END AS visit_band,
       count(*)::BIGINT AS sessions, sum(l.target)::BIGINT AS conversions,
       sum(l.target)::DOUBLE / count(*) AS conversion_rate
FROM sessions s JOIN labels l USING (session_id) GROUP BY 1"""

SQL["daily_conversion_trend"] = f"""WITH {LABELS_CTE}
SELECT {VISIT_DAY} AS visit_day, count(*)::BIGINT AS sessions, sum(l.target)::BIGINT AS conversions,
       sum(l.target)::DOUBLE / count(*) AS conversion_rate
FROM sessions s JOIN labels l USING (session_id) GROUP BY 1"""

SQL["conversion_by_device_and_os"] = f"""WITH {TRAINING_CTE}
SELECT device_category, device_os_new, count(*)::BIGINT AS sessions, sum(target)::BIGINT AS conversions,
       sum(target)::DOUBLE / count(*) AS conversion_rate
FROM training GROUP BY device_category, device_os_new"""

SQL["conversion_by_campaign_and_medium"] = f"""WITH {TRAINING_CTE}
SELECT utm_campaign, utm_medium, count(*)::BIGINT AS sessions, sum(target)::BIGINT AS conversions,
       sum(target)::DOUBLE / count(*) AS conversion_rate
FROM training GROUP BY utm_campaign, utm_medium"""

SQL["deduplicate_sessions"] = f"""
SELECT {", ".join(_SESSION_COLS)} FROM sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY
  {" + ".join(f"({c} IS NULL)::INTEGER" for c in _SESSION_COLS)},
  {", ".join(f"{c} DESC NULLS LAST" for c in _SESSION_COLS)}) = 1"""

SQL["conversion_after_action"] = f"""WITH
known AS (SELECT session_id, hit_number, event_action, event_action IN {GOALS} AS is_goal FROM hits
  WHERE session_id IS NOT NULL AND hit_number IS NOT NULL AND event_action IS NOT NULL),
goals AS (SELECT session_id, min(hit_number) AS goal_hit FROM known WHERE is_goal GROUP BY session_id)
SELECT event_action, count(DISTINCT k.session_id)::BIGINT AS sessions,
       count(DISTINCT g.session_id)::BIGINT AS conversions,
       count(DISTINCT g.session_id)::DOUBLE / count(DISTINCT k.session_id) AS conversion_rate
FROM known k LEFT JOIN goals g ON g.session_id = k.session_id
WHERE NOT is_goal AND (goal_hit IS NULL OR hit_number < goal_hit) GROUP BY event_action"""

SQL["client_conversion_by_first_source"] = f"""WITH {LABELS_CTE},
firsts AS (SELECT client_id, coalesce(utm_source, '(none)') AS utm_source FROM sessions
  QUALIFY row_number() OVER (PARTITION BY client_id
    ORDER BY visit_number NULLS LAST, session_id, coalesce(utm_source, '(none)')) = 1),
converting AS (SELECT DISTINCT client_id FROM sessions JOIN labels USING (session_id) WHERE target = 1)
SELECT utm_source, count(*)::BIGINT AS clients, count(c.client_id)::BIGINT AS converting_clients,
       count(c.client_id)::DOUBLE / count(*) AS conversion_rate
FROM firsts f LEFT JOIN converting c ON c.client_id = f.client_id GROUP BY utm_source"""

_ALL_VISITS = f"""both_sessions AS (SELECT {", ".join(_SESSION_COLS)} FROM sessions
  UNION ALL SELECT {", ".join(_SESSION_COLS)} FROM new_sessions),
visits AS (SELECT session_id, client_id, {VISIT_DAY} AS visit_day FROM both_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY
  {" + ".join(f"({c} IS NULL)::INTEGER" for c in _SESSION_COLS)},
  {", ".join(f"{c} DESC NULLS LAST" for c in _SESSION_COLS)}) = 1)"""

SQL["client_history_features"] = f"""WITH {_ALL_VISITS},
both_hits AS (SELECT session_id, hit_number, event_action, hit_page_path FROM hits
  UNION ALL SELECT session_id, hit_number, event_action, hit_page_path FROM new_hits),
{car_hits_cte("both_hits")},
goals AS (SELECT DISTINCT session_id FROM both_hits WHERE event_action IN {GOALS}),
seen AS (SELECT DISTINCT session_id, brand || ' ' || model AS car FROM car_hits),
earlier AS (SELECT v.session_id, e.session_id AS earlier_id, v.visit_day - e.visit_day AS days
  FROM visits v JOIN visits e ON e.client_id = v.client_id AND e.visit_day < v.visit_day),
counted AS (SELECT e.session_id, count(DISTINCT earlier_id) AS n, count(DISTINCT g.session_id) AS conversions,
    count(DISTINCT car) AS cars, min(days) AS days
  FROM earlier e LEFT JOIN goals g ON g.session_id = earlier_id LEFT JOIN seen s ON s.session_id = earlier_id
  GROUP BY e.session_id)
SELECT v.session_id, client_id, {", ".join(
    f"CASE WHEN visit_day IS NOT NULL THEN coalesce({c}, 0) END::BIGINT AS earlier_{name}"
    for c, name in (("n", "visits"), ("conversions", "conversions"), ("cars", "cars"))
)}, days::INTEGER AS days_since_last_visit
FROM visits v LEFT JOIN counted c ON c.session_id = v.session_id"""


def _viewed_cte(table: str, name: str) -> str:
    return f"""{car_hits_cte(table, name + "_hits")},
{name} AS (SELECT DISTINCT session_id, lower(split_part(brand || ' ' || model, '?', 1)) AS car
  FROM {name}_hits WHERE session_id IS NOT NULL)"""


SQL["recommend_cars"] = f"""WITH {_viewed_cte("hits", "old")}, {_viewed_cte("new_hits", "fresh")},
totals AS (SELECT car, count(*) AS n FROM old GROUP BY car),
pairs AS (SELECT a.car, b.car AS other, count(*) AS n
  FROM old a JOIN old b ON a.session_id = b.session_id AND a.car <> b.car GROUP BY a.car, b.car),
similar_cars AS (SELECT p.car, p.other, p.n::DOUBLE / (a.n + b.n - p.n) AS score
  FROM pairs p JOIN totals a ON a.car = p.car JOIN totals b ON b.car = p.other),
candidates AS (SELECT f.session_id, s.other AS car, max(score) AS score
  FROM fresh f JOIN similar_cars s ON s.car = f.car
  WHERE NOT EXISTS (SELECT 1 FROM fresh x WHERE x.session_id = f.session_id AND x.car = s.other)
  GROUP BY f.session_id, s.other)
SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY score DESC, car))::INTEGER AS rank, car, score
FROM candidates QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY score DESC, car) <= 3"""
