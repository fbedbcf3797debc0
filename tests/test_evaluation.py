"""Score groups, exact AUC by group, dealt values and the importance of features."""

import random

import pytest

from visitlens.operators import metrics as M
from visitlens.plans import features


def scores(spark, rows):
    return spark.createDataFrame(rows, "session_id string, p double, target int")


@pytest.mark.parametrize("n", [0, 3, 10, 27, 200])
def test_score_groups_cut_the_order_evenly(spark, n):
    rng = random.Random(n)
    rows = [(f"s{i}", rng.choice([0.1, 0.5, rng.random()]), int(rng.random() < 0.3)) for i in range(n)]
    found = {r.decile: r for r in M.score_groups(scores(spark, rows), "p", "session_id").collect()}
    rows.sort(key=lambda r: (-r[1], r[0]))
    rate, at = sum(r[2] for r in rows) / max(n, 1), 0
    for decile in range(1, 11):
        size = n // 10 + (decile <= n % 10)
        part, at = rows[at : at + size], at + size
        if not part:
            assert decile not in found
            continue
        hits = sum(r[2] for r in part)
        row = found[decile]
        assert (row.sessions, row.conversions) == (size, hits)
        assert row.mean_probability == pytest.approx(sum(r[1] for r in part) / size)
        assert row.lift == (pytest.approx(hits / size / rate) if rate else None)


def test_auc_by_group_equals_all_pairs(spark):
    rng = random.Random(1)
    rows = [(g, rng.randint(0, 9) / 10, rng.randint(0, 1)) for g in "abc" for _ in range(60)] + [("d", 0.5, 1)]
    found = dict(M.auc_by_group(scores(spark, rows), "session_id", "p").collect())
    for group in "abc":
        positive, negative = ([p for g, p, y in rows if g == group and y == want] for want in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in positive for b in negative)
        assert found[group] == pytest.approx(wins / len(positive) / len(negative))
    assert found["d"] is None
