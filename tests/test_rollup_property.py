"""The rollup equals a plain-Python brute force on random hits."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from visitlens.config import CAR_PAGE_PATTERN, GOAL_ACTIONS
from visitlens.operators.rollup import session_rollup
from visitlens.sources.schemas import HITS_SCHEMA

PATHS = [
    None,
    "autohub.example/",
    "autohub.example/cars/all/kia",
    "autohub.example/cars/all/kia/rio",
    "autohub.example/cars/all/Kia/rio?x=1",
    "m.autohub.example/cars/all/vw/polo/123",
    "autohub-example/cars/all/a b/c",
    "autohub.example/cars/all/a/b c",
]
ACTIONS = [None, "view", "sub_submit_success", "SUB_SUBMIT_SUCCESS", "sub_call_number_click"]

hit = st.tuples(
    st.sampled_from([None, "s1", "s2", "s3"]),
    st.one_of(st.none(), st.integers(min_value=1, max_value=6)),
    st.sampled_from(PATHS),
    st.sampled_from(ACTIONS),
)


def brute_force(rows):
    pattern = re.compile(CAR_PAGE_PATTERN)
    out = {}
    for sid, number, path, action in rows:
        if sid is None:
            continue
        r = out.setdefault(sid, {"target": 0, "car": 0, "numbers": [], "cars": set(), "last": None})
        r["target"] = max(r["target"], int(action in GOAL_ACTIONS))
        if number is not None:
            r["numbers"].append(number)
        m = pattern.search(path) if path is not None else None
        if m:
            r["car"] = 1
            brand, model = m.group(1), m.group(2)
            r["cars"].add(f"{brand} {model}")
            key = (number is None, number if number is not None else 0, brand, model)
            if r["last"] is None or key > r["last"]:
                r["last"] = key
    result = set()
    for sid, r in out.items():
        spread = max(r["numbers"]) - min(r["numbers"]) if r["numbers"] else None
        brand, model = (r["last"][2], r["last"][3]) if r["last"] else (None, None)
        n_cars = len(r["cars"]) if r["car"] else None
        result.add((sid, r["target"], r["car"], spread, brand, model, n_cars))
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(hit, min_size=1, max_size=25))
def test_rollup_matches_brute_force(spark, rows):
    full = [(s, "2022-05-01", None, n, "event", None, p, "c", a, None, None) for s, n, p, a in rows]
    df = spark.createDataFrame(full, HITS_SCHEMA)
    got = {tuple(r) for r in session_rollup(df).collect()}
    assert got == brute_force(rows)
