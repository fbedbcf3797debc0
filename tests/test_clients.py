"""Journeys, audience summaries and recommendations against plain counts. All rows are made up for the tests."""

import datetime
import random

import pytest

from visitlens.config import GOAL_ACTIONS
from visitlens.plans import clients, recommendations

CAR = "autohub.example/cars/all/{}/{}"


def visits_and_hits(spark, visits):
    """``visits`` has id, client, number, source, day and whether the visit converts."""
    sessions = [v[:5] for v in visits]
    hits = [(v[0], GOAL_ACTIONS[0] if v[5] else "view") for v in visits]
    return (
        spark.createDataFrame(
            sessions, "session_id string, client_id string, visit_number bigint, utm_source string, visit_date string"
        ),
        spark.createDataFrame(hits, "session_id string, event_action string"),
    )


def attributed(spark, visits):
    found = clients.channel_attribution(*visits_and_hits(spark, visits)).collect()
    return {r.utm_source: tuple(r)[1:] for r in found}


def test_two_journeys_share_their_conversion(spark):
    found = attributed(
        spark,
        [
            ("1", "x", 1, "A", None, False),
            ("2", "x", 2, "B", None, True),
            ("3", "x", 3, "C", None, True),  # comes after the conversion
            ("4", "y", None, "B", None, False),
        ],
    )
    assert found == {"A": pytest.approx((1, 0.5, 1 / 3)), "B": pytest.approx((2, 1, 2 / 3))}


def test_without_conversions_there_is_no_credit(spark):
    assert attributed(spark, [("1", "x", 1, None, None, False)]) == {"(none)": (1, None, 0.0)}
    assert attributed(spark, [("1", "x", 1, None, None, False)] * 0) == {}


def test_removal_effects_equal_the_chain_without_the_source(spark):
    rng = random.Random(3)
    visits = [
        (f"{c}-{n}", f"c{c}", n, rng.choice("ABCDE"), None, rng.random() < 0.2) for c in range(60) for n in range(rng.randint(1, 6))
    ]
    found = attributed(spark, visits)
    steps, journeys, converted = {}, {}, 0
    for _, client, _, source, _, converts in visits:
        if journeys.get(client, [""])[-1] != "converted":
            journeys.setdefault(client, []).extend([source] + ["converted"] * converts)
    for path in journeys.values():
        path = ["start", *path] + ["lost"] * (path[-1] != "converted")
        converted += path[-1] == "converted"
        for a, b in zip(path, path[1:]):
            steps.setdefault(a, []).append(b)

    def reaches(removed):
        chance = dict.fromkeys(steps, 0.0) | {"lost": 0.0, "converted": 1.0}
        for _ in range(300):
            chance |= {a: sum(0 if b == removed else chance[b] for b in to) / len(to) for a, to in steps.items()}
        return chance["start"]

    effects = {s: 1 - reaches(s) / reaches(None) for s in "ABCDE"}
    for source, (n, effect, credit) in found.items():
        assert n == sum(source in path for path in journeys.values())
        assert effect == pytest.approx(effects[source])
        assert credit == pytest.approx(converted * effect / sum(effects.values()))


def test_audience_comes_from_merged_daily_summaries(spark, tmp_path):
    rng = random.Random(5)
    start = datetime.date(2022, 12, 1)
    days = [d for d in range(60) if d % 9]  # some days have no visits
    rows = [(rng.choice(days), f"c{rng.randint(0, 3000)}") for _ in range(20000)]
    batch = lambda part: spark.createDataFrame(
        [(c, str(start + datetime.timedelta(d))) for d, c in part] + [("nobody", "no date")],
        "client_id string, visit_date string",
    )
    path = f"{tmp_path}/days"
    clients.add_daily_clients(batch(rows[:12000]), path)
    clients.add_daily_clients(batch(rows[9000:]), path)  # overlaps the first
    found = clients.rolling_audience(spark, path).collect()
    assert sorted((r.visit_day - start).days for r in found) == days
    for row in found:
        day = (row.visit_day - start).days
        for period in (1, 7, 28):
            exact = len({c for d, c in rows if day - period < d <= day})
            assert row[f"clients_{period}d"] == pytest.approx(exact, rel=0.05)


def test_recommended_cars_follow_shared_views(spark):
    def views(seen):
        rows = [(visit, CAR.format("B", car), 1) for visit, cars in seen.items() for car in cars]
        return spark.createDataFrame(rows, "session_id string, hit_page_path string, hit_number int")

    old = views({"1": "ab", "2": "aB", "3": ["a", "c?color=red", "a"]})
    new = views({"x": "a", "y": "abc", "z": "q", "w": ["A?x=1"]})
    found = sorted(map(tuple, recommendations.recommend_cars(old, new).collect()))
    expected = [(1, "b b", pytest.approx(2 / 3)), (2, "b c", pytest.approx(1 / 3))]
    assert found == [(visit, *row) for visit in "wx" for row in expected]
