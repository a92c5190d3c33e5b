"""Loads, landings and remaining document jobs against plain Python answers and round trips."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stellate.plans import feed, lake, retail, sales
from tests import bruteforce as bf
from tests.test_bruteforce import close, rows


def test_category_revenue_share(spark, small):
    monthly = defaultdict(float)
    per_month = defaultdict(float)
    for r in bf.sales_view(small):
        if r["year"] is None:
            continue
        monthly[(r["year"], r["month"], r["category"])] += r["sales"] or 0.0
        per_month[(r["year"], r["month"])] += r["sales"] or 0.0
    got = {(r["year"], r["month"], r["category"]): r for r in rows(sales.category_revenue_share(spark, small))}
    assert set(got) == set(monthly)
    for k, rev in monthly.items():
        total = per_month[k[:2]]
        assert close(got[k]["revenue"], rev) and close(got[k]["month_revenue"], total)
        assert close(got[k]["share"], rev / total if total else None)


def test_sales_lines_and_sold_only_staging(spark, odd):
    carts = bf.load(odd, "store_carts").to_dict("records")
    want = Counter()
    for c in carts:
        instant = bf.parse_instant(c["date"])
        day = instant.astimezone(dt.timezone.utc).date() if instant else None
        prods = c["products"] if c["products"] is not None and len(c["products"]) else [None]
        for e in prods:
            e = e or {}
            want[(c["id"], c["userId"], e.get("productId"), e.get("quantity"), day)] += 1
    got = Counter((r["id"], r["userId"], r["productId"], r["quantity"], r["date"])
                  for r in rows(lake.lake_sales_clean(spark, odd)))
    assert got == want
    products = Counter(bf.load(odd, "store_products")["id"])
    users = Counter(bf.load(odd, "store_users")["id"])
    expected = sum(n * products.get(pid, 0) * users.get(uid, 0)
                   for (_, uid, pid, _, _), n in want.items() if pid is not None and uid is not None)
    sold = lake.lake_staging_sold_only(spark, odd)
    assert sold.count() == expected
    assert sold.where(F.col("product_id").isNull() | F.col("sales_id").isNull() | F.col("customer_id").isNull()).count() == 0


def test_keyed_staging_keys_point_to_dimension_rows(spark, small):
    final = lake.staging_final_frame(spark, small)
    keyed = lake.build_staging_keyed(final)
    assert keyed.count() == final.count()
    assert keyed.where(F.col("product_key").isNull() | F.col("customer_key").isNull()).count() == 0
    assert keyed.where(F.col("sale_date").isNull() != F.col("date_key").isNull()).count() == 0
    for dim, key in [(lake.build_dim_product(final), "product_key"), (lake.build_dim_customer(final), "customer_key"),
                     (lake.build_dim_date(final), "date_key")]:
        assert keyed.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti").count() == 0


def test_cart_line_merge_replaces_revised_carts(spark, odd):
    base = {}
    for c in bf.load(odd, "store_carts").to_dict("records"):
        base[c["id"]] = c
    updates = {}
    for r in bf.load(odd, "cart_feed").sort_values("seq").to_dict("records"):
        doc, reason = bf.parse_message(r["body"])
        if reason is None:
            updates[doc["id"]] = doc
    want = Counter()
    for cid in set(base) | set(updates):
        if cid in updates:
            doc, source = updates[cid], "feed"
            prods, user = doc.get("products") or [None], doc.get("userId")
        else:
            c, source = base[cid], "base"
            prods = c["products"] if c["products"] is not None and len(c["products"]) else [None]
            user = c["userId"]
        for e in prods:
            e = e or {}
            want[(cid, user, e.get("productId"), e.get("quantity"), source)] += 1
    got = Counter((r["cart_id"], r["user_id"], r["product_id"], r["quantity"], r["source"])
                  for r in rows(feed.fact_sale_product_merge(spark, odd)))
    assert got == want


def test_repeated_merge_changes_nothing(spark, small):
    stored = feed.cart_lines_from_documents(feed.read_documents(spark, small)["carts"])
    updates = feed.latest_updates(feed.good_messages(feed.read_feed(spark, small)))
    once = feed.merge_cart_lines(stored, updates)
    twice = feed.merge_cart_lines(once, updates)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
