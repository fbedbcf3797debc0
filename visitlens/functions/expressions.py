"""Per-row features as JVM-side column expressions.

Every function takes and returns :class:`pyspark.sql.Column`, so the
expressions stay inside whole-stage code generation. Parsers are tolerant:
bad text yields null (or ``'unknown'``), never an error, also with ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.config import ANDROID_BRANDS, CAR_PAGE_PATTERN, GOAL_ACTIONS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conversion_flag(action, goals: Iterable[str] = GOAL_ACTIONS) -> Column:
    """1 when the action is exactly one of the goal actions, else 0 (null gives 0)."""
    return F.when(_col(action).isin(list(goals)), F.lit(1)).otherwise(F.lit(0))


def car_page_flag(path, pattern: str = CAR_PAGE_PATTERN) -> Column:
    """True when the path contains a match of the car-page pattern; null is false."""
    return F.coalesce(_col(path).rlike(pattern), F.lit(False))


def extract_item(path, pattern: str = CAR_PAGE_PATTERN) -> tuple[Column, Column]:
    """Brand and model: the two groups of the leftmost match, null off car pages.

    ``regexp_extract`` returns ``''`` when nothing matches, so the result is
    guarded by the car-page flag.
    """
    flag = car_page_flag(path, pattern)
    brand = F.when(flag, F.regexp_extract(_col(path), pattern, 1))
    model = F.when(flag, F.regexp_extract(_col(path), pattern, 2))
    return brand, model


def item_key(brand, model) -> Column:
    """Brand, one space, model; null when either part is null."""
    return F.concat(_col(brand), F.lit(" "), _col(model))


def infer_device_os(
    device_os, device_brand, device_category, android_brands: Iterable[str] = ANDROID_BRANDS
) -> Column:
    """Keep a present OS; fill a null one from the raw brand and the category.

    A null category counts as not desktop; brand matching is exact text.
    """
    brand = _col(device_brand)
    desktop = F.coalesce(_col(device_category) == F.lit("desktop"), F.lit(False))
    guess = (
        F.when((brand == "Apple") & desktop, F.lit("Macintosh"))
        .when(brand == "Apple", F.lit("iOS"))
        .when(brand.isin(list(android_brands)) & ~desktop, F.lit("Android"))
        .otherwise(F.lit("(not set)"))
    )
    return F.coalesce(_col(device_os), guess)


# Two signed decimal integers around a lower-case 'x', spaces allowed around each.
_RESOLUTION = r"^\s*([+-]?[0-9]+)\s*x\s*([+-]?[0-9]+)\s*$"


def resolution_class(
    resolution, low_pixels: int = 480 * 800, high_pixels: int = 1080 * 1920
) -> Column:
    """``low``, ``medium`` or ``high`` by pixel count, ``unknown`` when unparseable.

    Sides and their product must fit in a signed 64-bit integer.
    """
    res = _col(resolution)
    width = F.regexp_extract(res, _RESOLUTION, 1).try_cast("bigint")
    height = F.regexp_extract(res, _RESOLUTION, 2).try_cast("bigint")
    pixels = F.try_multiply(width, height)
    return (
        F.when(~F.coalesce(res.rlike(_RESOLUTION), F.lit(False)) | pixels.isNull(), F.lit("unknown"))
        .when(pixels < low_pixels, F.lit("low"))
        .when(pixels < high_pixels, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


# hours:minutes:seconds, each one or two ASCII digits.
_TIME = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def visit_hour(visit_time) -> Column:
    """Hour 0-23 of an ``H:m:s`` time text; out-of-range or malformed text gives null."""
    t = _col(visit_time)
    ok = F.coalesce(t.rlike(_TIME), F.lit(False))
    h = F.regexp_extract(t, _TIME, 1).try_cast("int")
    m = F.regexp_extract(t, _TIME, 2).try_cast("int")
    s = F.regexp_extract(t, _TIME, 3).try_cast("int")
    return F.when(ok & (h <= 23) & (m <= 59) & (s <= 59), h)


def parse_visit_date(visit_date, fmt: str = "yyyy-MM-dd") -> Column:
    """The date read strictly with ``fmt``: impossible dates and text that does
    not format back to itself (unpadded parts, other layouts) give null."""
    d = _col(visit_date)
    parsed = F.try_to_date(d, fmt)
    return F.when(F.date_format(parsed, fmt) == d, parsed)


def calendar_parts(day) -> tuple[Column, Column, Column]:
    """Month 1-12, weekday with Monday 0 to Sunday 6, and day of month 1-31."""
    d = _col(day)
    return F.month(d), F.weekday(d), F.dayofmonth(d)
