"""Round trips through stored tables, and held-out checks of the model jobs."""
from datetime import date, timedelta

from stellate.plans import scd
from stellate.sources import schemas
from tests.test_bruteforce import close, rows


def test_each_delivery_updates_customers_once(spark):
    def export(*people):
        filler = dict.fromkeys(["LastName", "Phone", "Address", "City", "Country", "Gender"])
        return spark.createDataFrame([{"_ord": i, "CustomerID": c, "FirstName": c, "Email": e, "Age": 30, **filler} for i, (c, e) in enumerate(people)],
                                     schemas.SHOP_CUSTOMERS)
    first, second = export(("x", "1"), ("y", "1"), ("x", "2")), export(("x", "3"), ("z", "1"))
    stored = None
    for delivery, given in ((1, first), (1, first), (2, second), (2, second), (1, first)):
        stored = scd.upsert_customers(stored, given, delivery)[0].checkpoint()
    assert {(r["customer_id"], r["email"], r["versions"]) for r in rows(stored)} == {("x", "3", 3), ("y", "1", 1), ("z", "1", 1)}
