"""Defaults of the feature engine, gathered in one configurable object."""

from __future__ import annotations

from dataclasses import dataclass, field

# Event actions that count as a conversion (a visit converts if any hit has one).
GOAL_ACTIONS = (
    "sub_car_claim_click",
    "sub_car_claim_submit_click",
    "sub_open_dialog_click",
    "sub_custom_question_submit_click",
    "sub_call_number_click",
    "sub_callback_submit_click",
    "sub_submit_success",
    "sub_car_request_submit_click",
)

# Car-page pattern: host, then /cars/all/<brand>/<model>. Unanchored, case-sensitive.
CAR_PAGE_PATTERN = "autohub.example/cars/all/([^/]+)/([^/]+)"

# Device brands whose phones and tablets run Android, used to fill a missing OS.
ANDROID_BRANDS = (
    "Samsung",
    "Xiaomi",
    "Huawei",
    "Realme",
    "OPPO",
    "Vivo",
    "OnePlus",
    "Asus",
    "Nokia",
    "Sony",
    "ZTE",
    "Google",
    "Meizu",
)

# Text values that exported CSV files use for a missing value; read as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

CAMPAIGN_COLUMNS = ("utm_source", "utm_medium", "utm_campaign", "utm_adcontent")

# The seven visit columns whose frequent values are learned as category lists,
# in the order the feature state stores them.
LIST_COLUMNS = CAMPAIGN_COLUMNS + ("device_brand", "geo_country", "geo_city")

NUMERIC_FEATURES = (
    "visit_number",
    "visit_hour",
    "visit_date_month",
    "visit_date_dayofweek",
    "visit_date_day",
    "is_car_page",
    "hit_range",
    "n_unique_cars",
)

CATEGORICAL_FEATURES = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_adcontent",
    "device_category",
    "device_browser",
    "device_brand_new",
    "device_os_new",
    "resolution_class",
    "geo_country_new",
    "geo_city_new",
    "brand",
    "model",
)

ID_COLUMNS = ("session_id", "client_id")
LABEL = "target"


@dataclass(frozen=True)
class FeatureConfig:
    """Parameters of feature extraction; every job takes its defaults from here."""

    goal_actions: tuple[str, ...] = GOAL_ACTIONS
    car_page_pattern: str = CAR_PAGE_PATTERN
    android_brands: tuple[str, ...] = ANDROID_BRANDS
    date_format: str = "yyyy-MM-dd"
    campaign_top_k: int = 15
    brand_top_k: int = 15
    country_top_k: int = 10
    city_share: str = "0.9"
    outlier_quantile: float = 0.99
    campaign_null: str = "(none)"
    campaign_fallback: str = "other"
    brand_fallback: str = "(not set)"
    geo_fallback: str = "other"
    item_default: str = "(not set)"
    low_pixels: int = 480 * 800
    high_pixels: int = 1080 * 1920
    list_columns: tuple[str, ...] = field(default=LIST_COLUMNS)

    def top_k(self, column: str) -> int:
        if column in CAMPAIGN_COLUMNS:
            return self.campaign_top_k
        if column == "device_brand":
            return self.brand_top_k
        if column == "geo_country":
            return self.country_top_k
        raise KeyError(f"{column} is not a top-k list column")

    def fallback(self, column: str) -> str:
        if column in CAMPAIGN_COLUMNS:
            return self.campaign_fallback
        if column == "device_brand":
            return self.brand_fallback
        return self.geo_fallback
