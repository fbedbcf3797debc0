"""Column expressions: per-row parsing and flags, all built-in Spark functions."""

from visitlens.functions.expressions import (
    calendar_parts,
    car_page_flag,
    conversion_flag,
    extract_item,
    infer_device_os,
    item_key,
    parse_visit_date,
    resolution_class,
    visit_hour,
)

__all__ = [
    "calendar_parts",
    "car_page_flag",
    "conversion_flag",
    "extract_item",
    "infer_device_os",
    "item_key",
    "parse_visit_date",
    "resolution_class",
    "visit_hour",
]
