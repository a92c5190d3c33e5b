"""Evaluations of the models against plain loops.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from stellate.plans import evaluation
from tests.test_bruteforce import rows

DAY = dt.date(2024, 1, 1)
SALES = "customer_id string, customer_key string, transaction_date timestamp_ntz, year int, month int, quantity long, sales double"


def test_forecast_errors_and_held_out_days(spark):
    r = random.Random(1)
    sold = {(c, d): r.randrange(9) for c in ("a", None) for d in range(0, 120, 2)} | {("gone", 3): 5, ("new", 119): 7}
    frame = lambda units: spark.createDataFrame([(c, DAY + dt.timedelta(days=d), n) for (c, d), n in units.items()], "category string, day date, units long")
    found = {x["category"]: x for x in rows(evaluation.backtest_forecast(frame(sold)))}
    assert set(found) == {"a", None, "gone", "new"}
    for c, x in found.items():
        held = [sold.get((c, d), 0) for d in range(92, 120)]
        mean = sum(sold.get((c, d), 0) for d in range(64, 92)) / 28
        assert x["actual_units"] == sum(held)
        assert x["naive_mae"] == pytest.approx(sum(abs(mean - n) for n in held) / 28)
        assert x["mae"] >= abs(x["forecast_units"] - x["actual_units"]) / 28 - 1e-9
    assert found["new"]["forecast_units"] == 0 and found["new"]["mae"] == 0.25
    changed = {x["category"]: x["forecast_units"] for x in rows(evaluation.backtest_forecast(frame({k: n * 50 if k[1] > 91 else n for k, n in sold.items()})))}
    assert changed == {c: x["forecast_units"] for c, x in found.items()}
    assert rows(evaluation.backtest_forecast(frame(sold).limit(0))) == []


def test_recommendation_hits_of_the_last_day(spark):
    r = random.Random(2)
    bought = [(i, r.randrange(40), min(r.randrange(30), r.randrange(30)), r.choice([None, 0, 1, 2]), DAY + dt.timedelta(days=r.randrange(9))) for i in range(300)]
    bought += bought[:50] + [(900, 77, 1, 1, DAY), (901, 1, 99, 1, DAY), (902, None, None, None, DAY)]
    users, products = spark.createDataFrame([(i,) for i in range(41)], "user_id long"), spark.createDataFrame([(i,) for i in range(31)], "product_id long")
    frame = spark.createDataFrame(bought, "cart_id long, user_id long, product_id long, quantity long, day date")
    days, buyers, held = defaultdict(set), defaultdict(set), defaultdict(set)
    known = [x for x in bought if x[1] in range(41) and x[2] in range(31)]
    for _, user, _, _, day in known:
        days[user].add(day)
    for _, user, product, _, day in known:
        if len(days[user]) > 1 and day == max(days[user]):
            held[user].add(product)
        else:
            buyers[product].add(user)
    popular = sorted(range(31), key=lambda p: (-len(buyers[p]), p))
    found = sorted(rows(evaluation.evaluate_recommendations(frame, users, products)), key=lambda x: x["k"])
    assert [x["k"] for x in found] == list(range(1, 11)) and {x["users"] for x in found} == {len(held)}
    for x in found:
        assert x["popular_hit_rate"] == pytest.approx(sum(bool(own & set(popular[:x["k"]])) for own in held.values()) / len(held))
    assert all(0 <= a["hit_rate"] <= b["hit_rate"] <= 1 for a, b in zip(found, found[1:]))
    assert rows(evaluation.evaluate_recommendations(frame.limit(0), users, products)) == []


def test_segments_add_up_to_all_customers(spark):
    r = random.Random(4)
    sold = [(f"c{r.randrange(50)}", r.randrange(300), r.choice([None, 5.0, r.random() * 100])) for _ in range(400)] + [("c1", 299, 1.0), ("new", 299, 9.0)]
    made = [(c, c, dt.datetime(2024, 1, 1, 5) + dt.timedelta(days=d), 2024, 1, 1, s) for c, d, s in sold]
    frame = spark.createDataFrame(made, SALES)
    known = {c for c, d, _ in sold if d < 210}
    revenue = {c: sum(s or 0 for v, d, s in sold if v == c and d >= 210) for c in known}
    found = rows(evaluation.evaluate_segments(frame))
    assert sum(x["customers"] for x in found) == len(known)
    assert sum(x["customers"] * x["mean_revenue"] for x in found) == pytest.approx(sum(revenue.values()))
    assert sum(x["customers"] * x["repeat_rate"] for x in found) == pytest.approx(len({c for c, d, _ in sold if d >= 210} & known))
    mean = sum(revenue.values()) / len(known)
    between = sum(x["customers"] * (x["mean_revenue"] - mean) ** 2 for x in found)
    assert {round(x["explained"], 9) for x in found} == {round(between / sum((s - mean) ** 2 for s in revenue.values()), 9)}
    assert rows(evaluation.evaluate_segments(frame.limit(0))) == []
