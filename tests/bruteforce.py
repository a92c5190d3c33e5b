"""Plain pandas / Python versions of the queries, written straight from their definitions.

They run on the small test folders only and serve as independent answers
to compare the Spark jobs with.
"""

import datetime as dt
import hashlib
import math
import os
import re

import pandas as pd

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}
SALE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$")


def load(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"), dtype_backend="pyarrow").astype(object).where(
        lambda d: d.notna(), None)


def none_if_nan(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def clean(df):
    df = df.copy().astype(object)
    for c in df.columns:
        df[c] = pd.Series([None if (isinstance(v, str) and v in TOKENS) else none_if_nan(v) for v in df[c]],
                          dtype=object, index=df.index)
    return df


def key(ns, *parts):
    enc = ["~" if p is None else f"{len(str(p))}:{p}" for p in parts]
    return hashlib.md5("|".join([ns] + enc).encode("utf-8")).hexdigest()


def sale_time(text):
    if text is None or not SALE_TIME.match(text):
        return None
    try:
        return dt.datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def first_rows(df, keys):
    """First row (lowest _ord) per key, nulls forming a group."""
    seen, out = set(), []
    for r in df.sort_values("_ord").to_dict("records"):
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def retail(root):
    return {n: clean(load(root, f"shop_{n}")) for n in ["customers", "products", "transactions"]}


def snowflake_fact(root):
    """Rows of the snowflake fact with customer id, category and parsed time carried along."""
    t = retail(root)
    cust = {r["CustomerID"]: r for r in first_rows(t["customers"], ["CustomerID"])}
    prod = {r["ProductID"]: r for r in first_rows(t["products"], ["ProductID"])}
    out = []
    for r in first_rows(t["transactions"], ["TransactionID"]):
        c, p = cust.get(r["CustomerID"]), prod.get(r["ProductID"])
        price = p["Price"] if p else None
        q = r["Quantity"]
        ts = sale_time(r["Timestamp"])
        out.append({
            "transaction_id": r["TransactionID"], "quantity": q, "transaction_price": price,
            "sales": q * price if q is not None and price is not None else None,
            "customer_key": key("dim_customer", c["CustomerID"], c["FirstName"], c["LastName"]) if c else None,
            "product_key": key("dim_product", p["ProductID"], p["ProductName"]) if p else None,
            "date_key": key("dim_date", ts.strftime("%Y-%m-%d %H:%M:%S.%f") if ts else None),
            "customer_id": c["CustomerID"] if c else None, "category": p["Category"] if p else None,
            "transaction_date": ts,
        })
    return out


def latest_carts(root):
    carts = load(root, "store_carts")
    latest = {}
    for r in carts.to_dict("records"):
        latest[r["id"]] = r
    return list(latest.values())


def items_of(products):
    if products is None:
        return []
    return sorted({e["productId"] for e in products if e is not None and none_if_nan(e["productId"]) is not None})


def ntile(rank, total, n):
    q, r = divmod(total, n)
    big = r * (q + 1)
    if rank <= big:
        return (rank - 1) // (q + 1) + 1
    return r + (rank - 1 - big) // q + 1


def customer_cities(root):
    """Per CustomerID: (city, country) of its first row with a city; country None when missing."""
    c = retail(root)["customers"]
    out = {}
    for r in first_rows(c[c["City"].notna()], ["CustomerID"]):
        out[r["CustomerID"]] = (r["City"], r["Country"])
    return out


def sales_view(root):
    """Snowflake fact rows with city, country, year and weekend flag of their dimension rows."""
    cities = customer_cities(root)
    rows = []
    for r in snowflake_fact(root):
        city, country = cities.get(r["customer_id"], (None, None)) if r["customer_key"] else (None, None)
        ts = r["transaction_date"]
        rows.append(dict(r, city=city, country=country, year=ts.year if ts else None,
                         month=ts.month if ts else None, is_weekend=bool(ts and ts.weekday() >= 5)))
    return rows


def parse_message(body):
    """(cart dict, reason) for a feed body, following the cart message rules."""
    import json
    try:
        doc = json.loads(body)
    except ValueError:
        return None, "invalid_json"
    if not isinstance(doc, dict):
        return None, "not_an_object"

    def is_long(v):
        return v is None or (isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63)

    ok = is_long(doc.get("id")) and is_long(doc.get("userId"))
    ok = ok and (doc.get("date") is None or isinstance(doc.get("date"), str))
    products = doc.get("products")
    if products is not None:
        ok = ok and isinstance(products, list)
        for e in products if isinstance(products, list) else []:
            if e is None:
                continue
            ok = ok and isinstance(e, dict) and is_long(e.get("productId")) and is_long(e.get("quantity"))
    if not ok:
        return None, "wrong_type"
    if doc.get("id") is None:
        return None, "missing_id"
    return doc, None


INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$")


def parse_instant(text):
    if text is None:
        return None
    try:
        if INSTANT.match(text):
            t = text.replace("Z", "+00:00")
            base, frac_zone = t[:19], t[19:]
            frac = ""
            if frac_zone.startswith("."):
                i = 1
                while i < len(frac_zone) and frac_zone[i].isdigit():
                    i += 1
                frac, frac_zone = frac_zone[1:i], frac_zone[i:]
            zone = frac_zone if ":" in frac_zone or len(frac_zone) <= 3 else frac_zone[:3] + ":" + frac_zone[3:]
            if len(zone) == 3:
                zone += ":00"
            d = dt.datetime.fromisoformat(base + zone)
            return d + dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)
        if re.match(r"^\d{4}-\d{2}-\d{2}$", text):
            return dt.datetime.fromisoformat(text + "T00:00:00+00:00")
    except ValueError:
        return None
    return None
