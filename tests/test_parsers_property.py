"""Resolution and time parsers equal plain-Python statements of their rules on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from visitlens.functions import expressions as X

SPACE = " \t\n\r\f\x0b"
LONG = (-(2**63), 2**63 - 1)


def resolution_rule(text):
    if text is None:
        return "unknown"
    parts = text.split("x")
    if len(parts) != 2:
        return "unknown"
    sides = []
    for part in parts:
        part = part.strip(SPACE)
        if not re.fullmatch(r"[+-]?[0-9]+", part):
            return "unknown"
        sides.append(int(part))
    product = sides[0] * sides[1]
    if not all(LONG[0] <= v <= LONG[1] for v in sides + [product]):
        return "unknown"
    return "low" if product < 384000 else "medium" if product < 2073600 else "high"


def hour_rule(text):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text or "")
    if not m:
        return None
    h, mi, s = (int(g) for g in m.groups())
    return h if h <= 23 and mi <= 59 and s <= 59 else None


resolution_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789xX +-._\t", max_size=14),
    st.builds(lambda a, b, sep: f"{a}{sep}{b}", st.integers(-10**12, 10**12), st.integers(-10**7, 10**7),
              st.sampled_from(["x", " x ", "X", "x\t", "xx"])),
)
time_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789: ", max_size=10),
    st.builds(lambda h, m, s: f"{h}:{m}:{s}", st.integers(0, 130), st.integers(0, 99), st.integers(0, 99)),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(resolution_text, min_size=1, max_size=40), st.lists(time_text, min_size=1, max_size=40))
def test_parsers_match_rules(spark, resolutions, times):
    df = spark.createDataFrame([(r,) for r in resolutions], "r string")
    got = [row[0] for row in df.select(X.resolution_class("r")).collect()]
    assert got == [resolution_rule(r) for r in resolutions]
    tf = spark.createDataFrame([(t,) for t in times], "t string")
    got = [row[0] for row in tf.select(X.visit_hour("t")).collect()]
    assert got == [hour_rule(t) for t in times]
