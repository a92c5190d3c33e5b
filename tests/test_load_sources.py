"""Loads from files, the log they leave, stored staging and reconciliation.  All rows are made up for the tests."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType, TimestampNTZType

from stellate.operators import coerce
from stellate.plans import lake, reconcile
from stellate.sources import  read_run_log, schemas, source_path

PRODUCTS = [{"id": 1, "title": "Bag", "price": 10.0, "rating": {"rate": 3.9, "count": 9007199254740993}}, {"title": "Cap", "id": 2}]
USERS = [{"id": 7, "password": "made-up", "phone": "555-0100", "address": {"city": "oslo", "zipcode": "00501"}}]
CARTS = [{"id": 5, "userId": 7, "date": "2024-03-02T00:00:00.000Z", "products": [{"quantity": 2, "productId": 1}]}]


def write_documents(folder, **changes):
    for name, documents in {"store_products": PRODUCTS, "store_users": USERS, "store_carts": CARTS}.items():
        lines = [json.dumps(d) for d in documents] + changes.get(name, [])
        (folder / f"{name}.json").write_text("\n".join(lines) + "\n\n")


def model_tables(warehouse):
    return {name for name in schemas.LAKE_TABLES if os.path.exists(f"{warehouse}/{name}")}


def test_staging_is_stored_once_and_reads_wide_columns_once(spark, small, monkeypatch):
    built = []
    build = lake.final_staging_of
    monkeypatch.setattr(lake, "final_staging_of", lambda documents: built.append(build(documents)) or built[-1])
    monkeypatch.setattr(lake, "files_state", lambda *_: "state of this test")
    rows = lake.staging_final_frame(spark, small).count()
    assert lake.lake_dim_product(spark, small).count() > 0 and len(built) == 1
    log = read_run_log(spark, f"{lake.shared_dir(spark)}/document-staging").collect()
    assert rows in [r["rows"] for r in log if r["table"] == "staging_final"]
    plan = built[0]._jdf.queryExecution().sparkPlan().toString()
    carts = [line for line in plan.splitlines() if "FileScan" in line and "store_carts" in line]
    assert sum("date#" in line.split("]")[0] for line in carts) == 1


def test_differing_sales_against_counters(spark):
    r = random.Random(8)
    source = [(r.choice([None, *map(str, range(300))]), r.choice([None, 1, 2, -4])) for _ in range(900)]
    stored = [x for i, x in enumerate(source) if i % 40] + [("lost", 1), ("7", 2)]
    swapped = [("s", 1), ("s", 3), ("t", 2), ("t", 2)]  # equally many lines and units, in other sales
    source, stored = source + swapped, stored + [("s", 2), ("s", 2), ("t", 3), ("t", 2)]
    frames = [spark.createDataFrame(x, "sale_id string, quantity long") for x in (source, stored)]
    lines = [Counter(i for i, _ in x) for x in (source, stored)]
    units = [Counter() for _ in lines]
    for total, side in zip(units, (source, stored)):
        for i, n in side:
            total[i] += n or 0
    expected = {(i, lines[0][i], lines[1][i], units[0][i], units[1][i]) for i in {*lines[0], *lines[1]}
                if (lines[0][i], units[0][i]) != (lines[1][i], units[1][i])}
    assert {tuple(x) for x in reconcile.differing_sales(*frames).collect()} == expected
    assert reconcile.differing_sales(frames[0], frames[0]).count() == 0


def test_times_are_coerced(spark):
    rows = spark.createDataFrame([("2024-02-29 10:00:00",), ("2023-02-29 10:00:00",), ("unknown",), (None,)], "at string")
    found = coerce(rows, StructType().add("at", TimestampNTZType())).collect()
    assert [x["at"] for x in found] == [dt.datetime(2024, 2, 29, 10), None, None, None]
