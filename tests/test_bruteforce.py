"""Spark jobs against plain Python answers on the small folder and the odd-rows folder."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest

from stellate.plans import baskets, lake, quality, retail, sales
from stellate.streaming import feed_stream
from tests import bruteforce as bf


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_snowflake_fact_matches_definition(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = {r["transaction_id"]: r for r in rows(retail.snowflake_fact_transaction(spark, root))}
    want = {r["transaction_id"]: r for r in bf.snowflake_fact(root)}
    assert set(got) == set(want)
    for tid, w in want.items():
        g = got[tid]
        for c in ["quantity", "customer_key", "product_key", "date_key"]:
            assert g[c] == w[c], (tid, c)
        assert close(g["sales"], w["sales"]) and close(g["transaction_price"], w["transaction_price"])
    assert len({r["transaction_key"] for r in got.values()}) == len(got)


def test_dimension_keys_resolve(spark, odd):
    fact = retail.snowflake_fact_transaction(spark, odd)
    for dim, k in [(retail.snowflake_dim_customer, "customer_key"), (retail.retail_dim_product, "product_key"),
                   (retail.snowflake_dim_date, "date_key")]:
        d = dim(spark, odd)
        assert d.count() == d.select(k).distinct().count()
        orphans = fact.where(f"{k} is not null").join(d.select(k), k, "left_anti").count()
        assert orphans == 0, k
    city = retail.snowflake_dim_city(spark, odd)
    cust = retail.snowflake_dim_customer(spark, odd)
    assert cust.where("city_key is not null").join(city.select("city_key"), "city_key", "left_anti").count() == 0


def test_monthly_sales_by_category(spark, odd):
    got = {(r["year"], r["month"], r["category"]): r for r in rows(sales.monthly_sales_by_category(spark, odd))}
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in bf.snowflake_fact(odd):
        ts = r["transaction_date"]
        k = (ts.year if ts else None, ts.month if ts else None, r["category"])
        want[k][0] += 1
        want[k][1] += r["quantity"] or 0
        want[k][2] += r["sales"] or 0.0
    assert set(got) == set(want)
    for k, (n, u, rev) in want.items():
        assert (got[k]["transactions"], got[k]["units"]) == (n, u) and close(got[k]["revenue"], rev)


def test_running_revenue_and_gaps(spark, small):
    fact = [r for r in bf.snowflake_fact(small) if r["customer_key"] is not None]
    by_c = defaultdict(list)
    for r in fact:
        by_c[r["customer_id"]].append(r)
    want_run = {}
    for c, rs in by_c.items():
        rs.sort(key=lambda r: (r["transaction_date"] is not None, r["transaction_date"] or dt.datetime.min,
                               r["transaction_id"]))
        total = 0.0
        for i, r in enumerate(rs, 1):
            total += r["sales"] or 0.0
            want_run[r["transaction_id"]] = (c, i, total)
    got = rows(sales.running_customer_revenue(spark, small))
    assert len(got) == len(want_run)
    for g in got:
        c, n, total = want_run[g["transaction_id"]]
        assert (g["customer_id"], g["purchase_no"]) == (c, n) and close(g["cumulative_revenue"], total)
    gaps = {r["customer_id"]: r for r in rows(sales.purchase_gap_stats(spark, small))}
    for c, rs in by_c.items():
        times = sorted({r["transaction_date"] for r in rs if r["transaction_date"] is not None})
        if not times:
            assert c not in gaps
            continue
        diffs = [(b - a).total_seconds() / 86400 for a, b in zip(times, times[1:])]
        g = gaps[c]
        assert g["purchases"] == len(times)
        assert close(g["avg_gap_days"], sum(diffs) / len(diffs) if diffs else None)
        assert close(g["max_gap_days"], max(diffs) if diffs else None)


def test_rfm_scores_are_quintiles(spark, small):
    got = rows(sales.rfm_scores(spark, small))
    n = len(got)
    for measure, score, worst_first in [("recency_days", "r_score", True), ("frequency", "f_score", False),
                                        ("monetary", "m_score", False)]:
        value = (lambda r: round(r[measure], 6)) if measure == "monetary" else (lambda r: r[measure])
        order = sorted(got, key=lambda r: ((-value(r)) if worst_first else value(r), r["customer_id"]))
        for rank, r in enumerate(order, 1):
            assert r[score] == bf.ntile(rank, n, 5), (measure, rank)


def test_daily_moving_average(spark, small):
    daily = defaultdict(float)
    for r in bf.snowflake_fact(small):
        if r["transaction_date"] is not None:
            daily[r["transaction_date"].date()] += r["sales"] or 0.0
    first, last = min(daily), max(daily)
    got = {r["day"]: r for r in rows(sales.daily_revenue_moving_average(spark, small))}
    assert len(got) == (last - first).days + 1
    for i in range((last - first).days + 1):
        d = first + dt.timedelta(days=i)
        window = [daily.get(d - dt.timedelta(days=k), 0.0) for k in range(7) if d - dt.timedelta(days=k) >= first]
        assert close(got[d]["revenue"], daily.get(d, 0.0)) and close(got[d]["avg_7d"], sum(window) / len(window))


def test_cart_shapes_and_pairs(spark, odd):
    latest = bf.latest_carts(odd)
    want = defaultdict(lambda: [0, 0])
    pair_counts = Counter()
    for c in latest:
        prods = c["products"]
        lines = 0 if prods is None else len(prods)
        units = 0 if prods is None else sum(bf.none_if_nan(e["quantity"]) or 0 for e in prods if e is not None)
        want[lines][0] += 1
        want[lines][1] += units
        pair_counts.update(itertools.combinations(bf.items_of(prods), 2))
    got = {r["lines"]: (r["carts"], r["units"]) for r in rows(baskets.cart_size_distribution(spark, odd))}
    assert got == {k: tuple(v) for k, v in want.items()}
    got_pairs = {(r["product_a"], r["product_b"]): r["carts"] for r in rows(baskets.basket_pair_counts(spark, odd))}
    assert got_pairs == {k: v for k, v in pair_counts.items() if v >= 2}


def test_frequent_itemsets_match_exhaustive_count(spark, small):
    latest = bf.latest_carts(small)
    baskets_ = [set(bf.items_of(c["products"])) for c in latest]
    need = math.ceil(0.01 * len(baskets_))
    want, size, frontier = {}, 1, [frozenset([i]) for i in sorted(set().union(*baskets_))]
    while frontier:
        counts = {s: sum(1 for b in baskets_ if s <= b) for s in frontier}
        keep = [s for s, n in counts.items() if n >= need]
        want.update({tuple(sorted(s)): counts[s] for s in keep})
        size += 1
        frontier = list({a | b for a in keep for b in keep if len(a | b) == size})
    got = {tuple(r["items"]): r["carts"] for r in rows(baskets.frequent_itemsets(spark, small))}
    assert got == want


def test_validation_reasons(spark, odd):
    t = bf.retail(odd)
    known_c = {c for c in t["customers"]["CustomerID"] if c is not None}
    known_p = {p for p in t["products"]["ProductID"] if p is not None}
    seen, want = set(), set()
    for r in t["transactions"].sort_values("_ord").to_dict("records"):
        q = r["Quantity"]
        checks = {
            "bad_timestamp": bf.sale_time(r["Timestamp"]) is None,
            "missing_customer": r["CustomerID"] is None,
            "unknown_customer": r["CustomerID"] is not None and r["CustomerID"] not in known_c,
            "missing_product": r["ProductID"] is None,
            "unknown_product": r["ProductID"] is not None and r["ProductID"] not in known_p,
            "bad_quantity": q is None or q < 1,
        }
        line = tuple(r[c] for c in ["TransactionID", "CustomerID", "ProductID", "Timestamp", "Quantity"])
        checks["repeated_line"] = line in seen
        seen.add(line)
        want |= {(r["_ord"], reason) for reason, bad in checks.items() if bad}
    got = {(r["_ord"], r["reason"]) for r in rows(quality.retail_transactions_validate(spark, odd))}
    assert got == want


def test_city_variants(spark, odd):
    c = bf.retail(odd)["customers"]
    groups = defaultdict(lambda: [set(), 0])
    for r in c.to_dict("records"):
        if r["City"] is None:
            continue
        k = (r["City"].strip().casefold(), r["Country"])
        groups[k][0].add(r["City"])
        groups[k][1] += 1
    want = {k: (len(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    got = {(r["city_norm"], r["country"]): (r["variants"], r["rows"]) for r in rows(quality.city_variants_report(spark, odd))}
    assert got == want


def test_lake_staging_row_counts(spark, odd):
    products = bf.load(odd, "store_products")
    carts = bf.load(odd, "store_carts")
    users = bf.load(odd, "store_users")
    lines = []
    for c in carts.to_dict("records"):
        prods = c["products"]
        if prods is None or len(prods) == 0:
            lines.append((c["userId"], None))
        else:
            lines += [(c["userId"], bf.none_if_nan(e["productId"])) for e in prods]
    line_by_product = Counter(p for _, p in lines if p is not None)
    ps = []
    for pid in products["id"]:
        n = line_by_product.get(pid, 0)
        ps += [(pid, u) for (u, p) in lines if p == pid] if n else [(pid, None)]
    user_count = Counter(users["id"])
    total = sum(user_count.get(u, 0) if u is not None and user_count.get(u) else 1 for _, u in ps)
    referenced = {u for _, u in ps if u is not None}
    total += sum(n for u, n in user_count.items() if u not in referenced)
    assert lake.lake_staging_initial(spark, odd).count() == total


def test_stream_jobs_match_sequential_replay(spark, odd):
    feed = bf.load(odd, "cart_feed").sort_values("seq").to_dict("records")
    first = {}
    for r in feed:
        first.setdefault(r["body"], r["seq"])
    got = {r["body"]: r["seq"] for r in rows(feed_stream.stream_dedup_deliveries(spark, odd))}
    assert got == first
    daily = rows(feed_stream.stream_daily_cart_totals(spark, odd))
    assert sum(r["carts"] for r in daily) > 0


def test_approximate_reports_within_bounds(spark, small):
    t = bf.load(small, "shop_transactions")
    exact = defaultdict(set)
    lines = Counter()
    for r in t.to_dict("records"):
        ts = bf.sale_time(r["Timestamp"])
        if ts is None:
            continue
        lines[(ts.year, ts.month)] += 1
        if r["CustomerID"] is not None:
            exact[(ts.year, ts.month)].add(r["CustomerID"])
    for r in rows(sales.approx_distinct_customers_monthly(spark, small)):
        k = (r["year"], r["month"])
        n = len(exact[k])
        assert r["lines"] == lines[k]
        assert r["customers"] == n if n < 100 else abs(r["customers"] - n) <= 0.05 * n
    values = defaultdict(list)
    for r in bf.snowflake_fact(small):
        if r["sales"] is not None:
            values[r["category"]].append(r["sales"])
    for r in rows(sales.approx_sale_value_quantiles(spark, small)):
        v = sorted(values[r["category"]])
        assert r["lines"] == len(v)
        for p in (50, 90, 99):
            target = math.ceil(p / 100 * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == r[f"p{p}"]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))


def test_entity_resolution_matches_union_find(spark, odd):
    from stellate.plans import entities
    c = bf.retail(odd)["customers"]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for r in c.to_dict("records"):
        cid = r["CustomerID"]
        if cid is None:
            continue
        find(cid)
        email = (r["Email"] or "").strip().lower()
        phone = "".join(ch for ch in (r["Phone"] or "") if ch.isdigit())
        if email:
            owners["e:" + email].append(cid)
        if phone:
            owners["p:" + phone].append(cid)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    want = {cid: (min(g), len(g)) for g in groups.values() for cid in g}
    got = {r["customer_id"]: (r["entity_id"], r["entity_size"])
           for r in rows(entities.customer_entity_resolution(spark, odd))}
    assert got == want
