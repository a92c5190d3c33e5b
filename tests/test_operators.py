import pytest
from pyspark.sql import functions as F

from stellate.operators import (distinct_rows, first_values, flatten_all, full_join_split, keep_first, keep_last,
                                left_join_split, update_from)


def test_update_from_overwrites_matches_keeps_the_rest_and_rejects_ambiguity(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, None, "z")], "k int, j string, v string")
    source = spark.createDataFrame([(1, "a", None), (2, "b", "new")], "k int, j string, v string")
    got = {r.k: r.v for r in update_from(target, source, ["k", "j"], {"v": "v"}).collect()}
    assert got == {1: None, 2: "new", 3: "z"}
    twice = source.unionByName(spark.createDataFrame([(2, "b", "again")], "k int, j string, v string"))
    with pytest.raises(Exception):
        update_from(target, twice, ["k", "j"], {"v": "v"}).collect()


def test_first_and_last_rows(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (None, 2, "n"), (None, 5, "m"), (2, 9, None)],
                               "k int, o int, v string")
    firsts = {r.k: r.v for r in keep_first(df, ["k"], ["o"]).collect()}
    lasts = {r.k: r.v for r in keep_last(df, ["k"], ["o"]).collect()}
    assert firsts == {1: "a", None: "n", 2: None} and lasts == {1: "c", None: "m", 2: None}
    fv = {r.k: r.v for r in first_values(df, ["k"], "o", ["v"], where=F.col("v").isNotNull()).collect()}
    assert fv == {1: "a", None: "n", 2: None}


def test_distinct_rows_ignores_listed_columns(spark):
    df = spark.createDataFrame([(0, "a"), (1, "a"), (2, "b")], "_ord long, v string")
    assert sorted(r.v for r in distinct_rows(df, ["_ord"]).collect()) == ["a", "b"]


def test_split_joins_equal_plain_outer_joins(spark):
    left = spark.createDataFrame([(1, "l1"), (1, "l1b"), (2, "l2"), (None, "ln")], "lk int, lv string")
    right = spark.createDataFrame([(1, "r1"), (3, "r3"), (None, "rn"), (1, "r1b")], "rk int, rv string")
    for split, how in [(left_join_split, "left"), (full_join_split, "full")]:
        got = sorted(map(str, split(left, right, "lk", "rk").collect()))
        want = sorted(map(str, left.join(right, left.lk == right.rk, how).collect()))
        assert got == want, how


def test_flatten_all_names_nested_paths(spark):
    df = spark.createDataFrame([(1, (2, (3.0, "x")))], "id int, a struct<b:int, g:struct<lat:double, lon:string>>")
    assert flatten_all(df).columns == ["id", "b", "g_lat", "g_lon"]
