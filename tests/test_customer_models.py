"""Merged customers, monthly snapshots and shared dimensions against plain loops.  Rows made here are invented."""

import calendar
import datetime as dt
from collections import Counter, defaultdict

from stellate.functions import MISSING_TOKENS
from stellate.plans import entities, lake, sales, unified
from tests import bruteforce as bf
from tests.test_bruteforce import close, rows


def test_entities_take_their_latest_row(spark, small):
    entity = {r["customer_id"]: r["entity_id"] for r in rows(entities.customer_entity_resolution(spark, small))}
    own = defaultdict(list)
    for r in bf.load(small, "shop_customers").to_dict("records"):
        if r["CustomerID"] is not None and r["CustomerID"] not in MISSING_TOKENS:
            own[entity[r["CustomerID"]]].append(r)
    found = rows(entities.customer_entity_merge(spark, small))
    assert {r["entity_id"] for r in found} == set(own) and len(found) == len({r["customer_key"] for r in found}) == len(own)
    clean = lambda x: None if isinstance(x, str) and x in MISSING_TOKENS or x != x else x
    for r in found:
        latest = max(own[r["entity_id"]], key=lambda x: x["_ord"])
        assert (r["customer_id"], r["email"], r["city"], r["gender"], r["age"]) == tuple(clean(latest[c]) for c in ("CustomerID", "Email", "City", "Gender", "Age"))
        assert (r["customer_ids"], r["export_rows"]) == (len({x["CustomerID"] for x in own[r["entity_id"]]}), len(own[r["entity_id"]]))


def test_snapshot_adds_up_month_by_month(spark, small):
    bought = defaultdict(list)
    for r in bf.sales_view(small):
        if r["customer_key"] is not None and r["transaction_date"] is not None:
            bought[r["customer_id"]].append((r["transaction_date"].date(), r["sales"] or 0.0))
    end = max(day for own in bought.values() for day, _ in own)
    expected = {}
    for customer, own in bought.items():
        year, month = min(own)[0].year, min(own)[0].month
        while (year, month) <= (end.year, end.month):
            last = dt.date(year, month, calendar.monthrange(year, month)[1])
            now, so_far = [s for d, s in own if (d.year, d.month) == (year, month)], [(d, s) for d, s in own if d <= last]
            expected[customer, dt.date(year, month, 1)] = (len(now), sum(now), len(so_far), sum(s for _, s in so_far), (last - max(so_far)[0]).days)
            year, month = year + month // 12, month % 12 + 1
    found = {(r["customer_id"], r["month"]): r for r in rows(sales.customer_monthly_snapshot(spark, small))}
    assert set(found) == set(expected)
    for key, (n, revenue, total, total_revenue, days) in expected.items():
        r = found[key]
        assert (r["transactions"], r["total_transactions"], r["days_since_purchase"]) == (n, total, days)
        assert close(r["revenue"], revenue) and close(r["total_revenue"], total_revenue)


def test_unified_sales_keep_every_sale(spark, small):
    def shared(text):
        text = (text or "").strip().lower()
        return None if text in {t.lower() for t in MISSING_TOKENS} else text

    expected = Counter(("retail", r["transaction_id"], r["transaction_date"] and r["transaction_date"].date(), shared(r["category"]), shared(r["city"]), r["quantity"])
                       for r in bf.sales_view(small))
    expected += Counter(("documents", str(r["sales_id"]), r["sale_date"], shared(r["category"]), shared(r["city"]), r["quantity"])
                        for r in rows(lake.lake_staging_final(spark, small)) if r["sales_id"] > 0)
    assert Counter(tuple(r)[:6] for r in unified.unified_sales_load(spark, small).collect()) == expected
