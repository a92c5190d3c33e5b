"""More Spark jobs against plain Python answers."""

import datetime as dt
from collections import Counter, defaultdict

from stellate.plans import baskets, feed, quality, sales, scd
from stellate.streaming import feed_stream
from tests import bruteforce as bf
from tests.test_bruteforce import close, rows


def test_geo_and_calendar_reports(spark, odd):
    view = bf.sales_view(odd)
    by_cc = defaultdict(lambda: [set(), 0, 0.0])
    by_week = defaultdict(lambda: [0, 0.0])
    rollup = defaultdict(lambda: [0, 0.0])
    for r in view:
        g = by_cc[(r["country"], r["city"])]
        if r["customer_id"] is not None:
            g[0].add(r["customer_id"])
        g[1] += 1
        g[2] += r["sales"] or 0.0
        w = by_week[(r["year"], r["is_weekend"])]
        w[0] += 1
        w[1] += r["sales"] or 0.0
        for key in [(3, r["country"], r["city"], r["year"]), (2, r["country"], None, r["year"]),
                    (1, None, None, r["year"]), (0, None, None, None)]:
            rollup[key][0] += 1
            rollup[key][1] += r["sales"] or 0.0
    got = {(r["country"], r["city"]): r for r in rows(sales.sales_by_country_city(spark, odd))}
    assert set(got) == set(by_cc)
    for k, (ids, n, rev) in by_cc.items():
        assert (got[k]["customers"], got[k]["transactions"]) == (len(ids), n) and close(got[k]["revenue"], rev)
    got = {(r["year"], r["is_weekend"]): r for r in rows(sales.weekend_weekday_sales(spark, odd))}
    assert set(got) == set(by_week)
    for k, (n, rev) in by_week.items():
        assert got[k]["transactions"] == n and close(got[k]["revenue_per_transaction"], rev / n)
    got = {(r["level"], r["country"], r["city"], r["year"]): r for r in rows(sales.sales_rollup_geo_time(spark, odd))}
    assert set(got) == set(rollup)
    for k, (n, rev) in rollup.items():
        assert got[k]["transactions"] == n and close(got[k]["revenue"], rev)


def test_customer_value_cohorts_and_top_products(spark, small):
    view = [r for r in bf.sales_view(small)]
    clv = defaultdict(list)
    for r in view:
        if r["customer_key"] is not None:
            clv[r["customer_id"]].append(r)
    got = {r["customer_id"]: r for r in rows(sales.customer_lifetime_value(spark, small))}
    assert set(got) == set(clv)
    first_month = {}
    months = defaultdict(set)
    for c, rs in clv.items():
        times = [r["transaction_date"] for r in rs if r["transaction_date"] is not None]
        qs = [r["quantity"] for r in rs if r["quantity"] is not None]
        g = got[c]
        assert g["first_purchase"] == (min(times) if times else None)
        assert g["last_purchase"] == (max(times) if times else None)
        assert g["transactions"] == len(rs) and g["units"] == (sum(qs) if qs else None)
        assert close(g["revenue"], sum(r["sales"] or 0.0 for r in rs))
        assert g["active_months"] == len({(t.year, t.month) for t in times})
        if times:
            first_month[c] = min((t.year, t.month) for t in times)
            months[c] = {(t.year, t.month) for t in times}
    cohorts = defaultdict(Counter)
    sizes = Counter(first_month.values())
    for c, ms in months.items():
        fy, fm = first_month[c]
        for y, m in ms:
            cohorts[f"{fy:04d}-{fm:02d}"][(y - fy) * 12 + m - fm] += 1
    got = {(r["cohort_month"], r["months_since"]): r for r in rows(sales.monthly_cohort_retention(spark, small))}
    want = {(k, s): n for k, cnt in cohorts.items() for s, n in cnt.items()}
    assert {k: v["active"] for k, v in got.items()} == want
    for (k, _), v in got.items():
        y, m = map(int, k.split("-"))
        assert v["cohort_size"] == sizes[(y, m)]
    per_product = defaultdict(lambda: [None, None, 0.0, None])
    for r in view:
        if r["product_key"] is None:
            continue
        p = per_product[(r["category"], r["product_key"])]
        p[2] += r["sales"] or 0.0
        if r["quantity"] is not None:
            p[3] = (p[3] or 0) + r["quantity"]
    got = rows(sales.top_products_per_category(spark, small))
    by_cat = defaultdict(list)
    for (cat, _), p in per_product.items():
        by_cat[cat].append(p[2])
    for cat, revs in by_cat.items():
        want_top = sorted(revs, reverse=True)[:5]
        got_top = [r["revenue"] for r in sorted((r for r in got if r["category"] == cat), key=lambda r: r["rank"])]
        assert len(got_top) == len(want_top) and all(close(a, b) for a, b in zip(got_top, want_top))


def test_feed_parsing_and_health(spark, odd):
    feed_rows = bf.load(odd, "cart_feed").sort_values("seq").to_dict("records")
    parsed = {r["seq"]: bf.parse_message(r["body"]) for r in feed_rows}
    want_lines = Counter()
    for r in feed_rows:
        doc, reason = parsed[r["seq"]]
        if reason:
            continue
        prods = doc.get("products") or [None]
        for e in prods:
            e = e or {}
            want_lines[(r["seq"], doc["id"], doc.get("userId"), doc.get("date"), e.get("productId"),
                        e.get("quantity"))] += 1
    got = Counter((r["seq"], r["cart_id"], r["user_id"], r["cart_date"], r["product_id"], r["quantity"])
                  for r in rows(feed.cart_feed_ingest(spark, odd)))
    assert got == want_lines
    seen, hours = set(), defaultdict(lambda: [0, 0, 0])
    for r in feed_rows:
        ts = r["received_at"]
        h = hours[ts.replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += parsed[r["seq"]][1] is not None
        h[2] += r["body"] in seen
        seen.add(r["body"])
    got = {r["hour"].replace(tzinfo=None): (r["messages"], r["bad"], r["repeats"])
           for r in rows(feed.feed_health_hourly(spark, odd))}
    want = {k.replace(tzinfo=None): tuple(v) for k, v in hours.items()}
    assert got == want


def test_streamed_upsert_late_and_daily(spark, odd):
    feed_rows = bf.load(odd, "cart_feed").sort_values("seq").to_dict("records")
    latest, late, daily_state, max_seen = {}, set(), {}, None
    for r in feed_rows:
        doc, reason = bf.parse_message(r["body"])
        if reason:
            continue
        prods = doc.get("products") or []
        lines = len(prods)
        units = sum((e or {}).get("quantity") or 0 for e in prods)
        latest[doc["id"]] = (doc.get("userId"), doc.get("date"), lines, units, r["seq"])
        instant = bf.parse_instant(doc.get("date"))
        if instant is None:
            continue
        received = r["received_at"].replace(tzinfo=dt.timezone.utc) if r["received_at"].tzinfo is None \
            else r["received_at"]
        lateness = (received - instant).total_seconds()
        if int(lateness // 1) > 86400:
            late.add(r["seq"])
        if max_seen is None or instant >= max_seen - dt.timedelta(hours=48):
            daily_state[doc["id"]] = (instant, lines, units)
        max_seen = instant if max_seen is None else max(max_seen, instant)
    got = {r["cart_id"]: (r["user_id"], r["cart_date"], r["lines"], r["units"], r["last_seq"])
           for r in rows(feed_stream.cart_feed_stream_upsert(spark, odd))}
    assert got == latest
    assert {r["seq"] for r in rows(feed_stream.stream_late_messages(spark, odd))} == late
    want_daily = defaultdict(lambda: [0, 0, 0])
    for instant, lines, units in daily_state.values():
        d = want_daily[instant.astimezone(dt.timezone.utc).date()]
        d[0] += 1
        d[1] += lines
        d[2] += units
    got = {r["day"]: (r["carts"], r["lines"], r["units"]) for r in rows(feed_stream.stream_daily_cart_totals(spark, odd))}
    assert got == {k: tuple(v) for k, v in want_daily.items()}


def test_customer_history_and_upsert(spark, odd):
    c = bf.retail(odd)["customers"]
    attrs = ["FirstName", "LastName", "Email", "Phone", "Address", "City", "Country", "Age", "Gender"]
    versions, latest, counts = defaultdict(list), {}, Counter()
    for r in c.sort_values("_ord").to_dict("records"):
        cid = r["CustomerID"]
        if cid is None:
            continue
        vals = tuple(r[a] for a in attrs)
        if not versions[cid] or versions[cid][-1][1] != vals:
            versions[cid].append((r["_ord"], vals))
        latest[cid] = r
        counts[cid] += 1
    got = rows(scd.dim_customer_history(spark, odd))
    assert len(got) == sum(len(v) for v in versions.values())
    for g in got:
        vs = versions[g["customer_id"]]
        start, vals = vs[g["version"] - 1]
        nxt = vs[g["version"]][0] if g["version"] < len(vs) else None
        assert (g["valid_from_ord"], g["valid_to_ord"], g["is_current"]) == (start, nxt, nxt is None)
        assert g["email"] == vals[2] and g["age"] == vals[7]
    got = {r["customer_id"]: r for r in rows(scd.dim_customer_upsert(spark, odd))}
    assert set(got) == set(latest)
    for cid, r in latest.items():
        assert (got[cid]["email"], got[cid]["city"], got[cid]["versions"]) == (r["Email"], r["City"], counts[cid])
    assert len({g["customer_key"] for g in got.values()}) == len(got)


def test_profile_duplicates_and_heavy_hitters(spark, odd):
    prof = {(r["table"], r["column"]): r for r in rows(quality.column_profile(spark, odd))}
    for table in ["shop_customers", "shop_transactions"]:
        df = bf.load(odd, table)
        for col in df.columns:
            vals = list(df[col])
            nn = [v for v in vals if v is not None]
            blank = sum(1 for v in nn if isinstance(v, str) and v.strip() == "")
            assert (prof[(table, col)]["rows"], prof[(table, col)]["nulls"]) == (len(vals), len(vals) - len(nn))
            assert prof[(table, col)]["distinct_values"] == len(set(nn)), (table, col)
            assert prof[(table, col)]["blank"] == blank
    dups = {(r["table"], r["key_value"]): (r["rows"], r["versions"]) for r in rows(quality.duplicate_key_report(spark, odd))}
    for table, key in [("shop_customers", "CustomerID"), ("shop_transactions", "TransactionID")]:
        df = bf.load(odd, table)
        groups = defaultdict(list)
        for r in df.to_dict("records"):
            if r[key] is not None:
                groups[r[key]].append(tuple(v for k, v in r.items() if k != "_ord"))
        want = {(table, k): (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
        assert {k: v for k, v in dups.items() if k[0] == table} == want
    units = Counter()
    for cart in bf.load(odd, "store_carts").to_dict("records"):
        for e in cart["products"] if cart["products"] is not None else []:
            if e is not None and e["productId"] is not None:
                units[e["productId"]] += e["quantity"] or 0
    top = rows(baskets.approx_top_products_by_units(spark, odd))
    total = sum(units.values())
    assert {p for p, u in units.items() if u > total / 20} <= {r["product_id"] for r in top}
    assert all(r["est_units"] == units[r["product_id"]] for r in top)


def test_customer_history_is_independent_of_bucket_size(spark, odd):
    from stellate.sources import read_retail
    customers = read_retail(spark, odd)["customers"]
    default = sorted(str(tuple(r)) for r in scd.build_customer_history(customers).collect())
    tiny = sorted(str(tuple(r)) for r in scd.build_customer_history(customers, bucket_rows=7).collect())
    assert default == tiny
