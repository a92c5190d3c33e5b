"""Rules at the edges of text, messages and deliveries.  All rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from stellate.functions import is_decimal_text, parse_instant, parse_sale_time
from stellate.operators.components import connected_components
from stellate.plans.entities import resolve_customers
from stellate.plans.feed import parse_messages
from stellate.sources import schemas
from stellate.streaming import feed_stream


def test_times_and_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("2024-01-02 03:04:05\n", "2024-01-02\n", ".5", "5.", "5.0")], "a string, b string, c string, d string, e string") \
        .select(parse_sale_time(F.col("a")), parse_instant(F.col("b")), *[is_decimal_text(F.col(c)) for c in "cde"]).first()
    assert tuple(row) == (None, None, False, False, True)


def test_messages_with_more_than_one_value_are_bad(spark):
    bodies = ['{"id":1}', '{"id":1} xyz', '{"id":2}{"id":3}']
    feed = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], schemas.CART_FEED)
    assert [r["reason"] for r in parse_messages(feed).orderBy("seq").collect()] == [None, "invalid_json", "invalid_json"]


def test_padded_missing_emails_link_nobody(spark):
    people = spark.createDataFrame([("C1", "N/A ", None), ("C2", "N/A ", None), ("C3", "a@x ", None), ("C4", "A@x", None)],
                                   "CustomerID string, Email string, Phone string")
    assert {r["customer_id"]: r["entity_id"] for r in resolve_customers(people).collect()} == {"C1": "C1", "C2": "C2", "C3": "C3", "C4": "C3"}


def test_long_chains_are_one_component(spark):
    nodes = spark.range(40).withColumnRenamed("id", "node")
    links = nodes.select("node", F.explode(F.array(F.col("node"), F.col("node") + 1)).alias("link"))
    assert {r["label"] for r in connected_components(nodes, links).collect()} == {0}


def test_stream_reads_a_folder_like_a_file(spark, tmp_path):
    rows = [(i, dt.datetime(2024, 1, 1), f'{{"id":{i % 7}}}') for i in range(40)]
    feed = spark.createDataFrame(rows, schemas.CART_FEED)
    feed.repartition(4).write.parquet(str(tmp_path / "in" / "cart_feed.parquet"))
    found = feed_stream.dedup_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    assert sorted(r["seq"] for r in found.collect()) == list(range(7))
