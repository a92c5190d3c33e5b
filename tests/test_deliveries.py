"""Several deliveries into one stored model against one load of everything.  All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from stellate.operators import fill_nulls_from
from stellate.plans import retail
from stellate.sources import schemas

SCHEMAS = {"customers": schemas.SHOP_CUSTOMERS, "products": schemas.SHOP_PRODUCTS, "transactions": schemas.SHOP_TRANSACTIONS}


def made_up_exports(seed):
    """Rows in which ids repeat, arrive after their sales, and get a city only later."""
    r = random.Random(seed)
    some = lambda *values: r.choice([*values, None])
    customers = [(i, some(*(f"C{k}" for k in range(25))), r.choice(["Ann", "ANN", "NA"]), "Lee", f"mail{i}", some("1"), "st", some("Paris", "Oslo", "N/A"),
                  some("FR", "NO"), i, some("F")) for i in range(60)]
    products = [(i, some(*(f"P{k}" for k in range(20))), r.choice(["Pen", "Pen v2"]), some("Office"), some(1.5, 2.0, 8.0)) for i in range(40)]
    sales = [(i, some(*(f"T{k}" for k in range(90))), some(*(f"C{k}" for k in range(30))), some(*(f"P{k}" for k in range(24))),
              f"2024-0{r.randrange(1, 9)}-11 10:00:00", some(1, 2, 5)) for i in range(120)]
    return {"customers": customers, "products": products, "transactions": sales}


def test_filling_keeps_values_and_refuses_ambiguous_keys(spark):
    target = spark.createDataFrame([("a", None, None), ("a", None, 5), ("b", "x", None), (None, None, None)], "k string, j string, v int")
    source = spark.createDataFrame([("a", None, 1), ("b", "x", 2), (None, None, 3)], "k string, j string, w int")
    on = {"k": "k", "j": "j"}
    assert sorted(r["v"] for r in fill_nulls_from(target, source, on, {"v": "w"}).collect()) == [1, 2, 3, 5]
    with pytest.raises(Exception, match="several rows have the same k, j"):
        fill_nulls_from(target, source.unionByName(source), on, {"v": "w"}).collect()
