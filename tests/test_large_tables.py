"""Forms that stay exact while they avoid comparing every pair or every whole row."""

import json

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stellate.operators import best_matches
from stellate.plans import lake, retail, sales
from stellate.sources import read_documents, read_retail, schemas, write_table


def test_best_matches_equal_all_products(spark):
    draw = np.random.default_rng(3)
    seekers = draw.normal(size=(700, 5)).astype("float32")
    items = (draw.normal(size=(3000, 5)) * draw.exponential(size=(3000, 1))).astype("float32")
    frame = lambda vectors: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, features array<float>")
    found = {r["seeker"]: r["best"] for r in best_matches(frame(seekers), frame(items), 10).collect()}
    products = seekers @ items.T
    assert len(found) == 700
    for i, best in found.items():
        assert [b["item"] for b in best] == np.argsort(-products[i])[:10].tolist()
        assert np.allclose([b["score"] for b in best], -np.sort(-products[i])[:10], rtol=1e-5)


def test_best_matches_of_few_items(spark):
    one = spark.createDataFrame([(7, [1.0, 0.0])], "id bigint, features array<float>")
    two = spark.createDataFrame([(1, [-1.0, 0.0]), (2, [2.0, 5.0])], "id bigint, features array<float>")
    assert [(r["seeker"], [b["item"] for b in r["best"]]) for r in best_matches(one, two, 10).collect()] == [(7, [2, 1])]


def test_final_staging_from_short_rows_equals_comparing_whole_rows(spark):
    # Made-up documents: repeated ones, and ones with id 0 that look like the fill values.
    place = ("lyon", "main st", 5, "1", ("1.5", "2"))
    users = spark.createDataFrame([(1, "a@example.org", "a", "x", "1", ("ann", "lee"), place), (1, "a@example.org", "a", "y", "2", ("ANN", "LEE"), place),
                                   (0, None, None, None, None, None, None), (2, "b@example.org", "b", "x", "1", ("bo", "li"), place)], schemas.STORE_USERS)
    products = spark.createDataFrame([(1, "mug", "d", "c", 2.0, "i", (4.0, 3)), (1, "mug", "d", "c", 2.0, "i", (4.0, 3)), (0, None, None, None, None, None, None),
                                      (3, "pen", "d", "c", float("nan"), "i", None)], schemas.STORE_PRODUCTS)
    day, lines = "2024-01-02T00:00:00.000Z", [(1, 2), (1, 2), (0, 1), (9, 1), (None, None)]
    carts = spark.createDataFrame([(5, 1, day, lines), (5, 1, day, lines), (5, 0, day, lines), (5, 77, day, lines), (5, 78, day, lines), (5, None, day, lines),
                                   (0, 0, None, [(0, None), (1, 1)]), (0, 1, day, [(1, 1)])], schemas.STORE_CARTS)
    documents = {"products": products, "users": users, "carts": carts}
    clean = lake._clean(documents)
    whole = lake.build_staging_final(lake.build_staging_initial(*clean)).collect()
    short = lake.final_staging_of(documents).collect()
    assert sorted(map(repr, short)) == sorted(map(repr, whole)) and len(set(map(repr, short))) == len(short)


def test_staging_joins_hash_users_and_products_and_sort_no_lines(spark, small):
    for staged in (lake.lake_staging_initial, lake.lake_staging_sold_only):
        plan = staged(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def aggregates(frame, kind):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if f"{kind}Aggregate" in line]


def test_final_staging_never_compares_whole_rows(spark, small):
    found = aggregates(lake.final_staging_of(read_documents(spark, small)), "Hash")
    assert found and not any("description#" in line and "sales_id#" in line for line in found)


def test_first_days_are_found_without_sorting_lines(spark, small):
    assert not any("sale_date" in line for build in (lake.lake_customer_city_key, lake.lake_fact_sale, lake.lake_sale_lines)
                   for line in aggregates(build(spark, small), "Sort"))


def test_revenue_of_products_is_summed_without_sorting_lines(spark, small):
    assert not any("sum(" in line for line in aggregates(sales.top_products_per_category(spark, small), "Sort"))


def test_stored_keys_take_little_more_than_their_information(spark, tmp_path):
    keys = spark.range(200_000).select(F.md5(F.col("id").cast("string")).alias("key"))
    write_table(keys, str(tmp_path / "keys"))
    assert sum(f.stat().st_size for f in (tmp_path / "keys").glob("*.parquet")) < 20 * 200_000


def moved_keys(frame):
    """Types of the key columns with which sales lines leave their task."""
    def walk(node):
        schema = StructType.fromJson(json.loads(node.schema().json()))
        if "Exchange" in node.nodeName() and "TransactionID" in schema.names:
            yield from ((f.name, f.dataType.typeName()) for f in schema.fields if f.name.endswith("_key"))
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))
    return set(walk(frame._jdf.queryExecution().executedPlan().initialPlan()))


def test_sales_lines_carry_short_keys_through_shuffles(spark, small):
    raw = read_retail(spark, small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keyed = retail.build_keyed_sales_staging(raw["transactions"], raw["customers"], raw["products"])
    try:
        assert moved_keys(keyed) == {("customer_key", "binary")}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = spark.createDataFrame(keyed.limit(50).collect(), keyed.schema)
    assert moved_keys(retail.build_fact_from_keyed_staging(stored)) == {(f"{c}_key", "binary") for c in ("customer", "product", "date")}


def test_tables_are_written_by_tasks_that_read_little(spark, tmp_path):
    numbers = spark.range(0, 5_000_000, 1, 1).select(F.xxhash64("id").alias("number"))  # 40 MB that can't be compressed
    numbers.write.option("parquet.block.size", 4 << 20).parquet(f"{tmp_path}/source")
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(name) for name in names]
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        audit = write_table(spark.read.parquet(f"{tmp_path}/source"), f"{tmp_path}/stored")
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert audit.rows == 5_000_000 and len(list((tmp_path / "stored").glob("*.parquet"))) == 2
    assert [spark.conf.get(name) for name in names] == before
