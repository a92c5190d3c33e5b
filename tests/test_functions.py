import datetime as dt

from pyspark.sql import functions as F

from stellate.functions import (fold_case, is_decimal_text, null_if_missing, parse_instant, parse_sale_time,
                                strip_space, surrogate_key, title_case, to_bigint, to_double, utc_date, utc_hour)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_restarts_after_any_non_letter(spark):
    got = one_col(spark, ["o'neil", "anne-marie", "3rd ave", "NA", "mcDONALD", None, "élise", ""], title_case)
    assert got == ["O'Neil", "Anne-Marie", "3Rd Ave", "Na", "Mcdonald", None, "Élise", ""]
    assert one_col(spark, ["a\ue000b c", "x\ue000 y"], title_case) == ["A\ue000B C", "X\ue000 Y"]


def test_missing_tokens_become_null_and_other_text_is_kept(spark):
    got = one_col(spark, ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
                          " NA", "na", "Paris "], null_if_missing)
    assert got[:11] == [None] * 11
    assert got[11:] == [" NA", "na", "Paris "]


def test_sale_time_accepts_space_or_t_and_rejects_the_rest(spark):
    got = one_col(spark, ["2021-01-01 12:23:24", "2021-01-01T12:23:24", "2021-02-30 10:00:00", "unknown", "",
                          "31-12-2021 10:00:00", "2021-01-01 25:00:00", None, "2021-01-01 12:23"], parse_sale_time)
    assert got[0] == dt.datetime(2021, 1, 1, 12, 23, 24)
    assert got[1] == dt.datetime(2021, 1, 1, 12, 23, 24)
    assert got[2:] == [None] * 7


def test_instants_convert_offsets_to_utc_dates(spark):
    got = one_col(spark, ["2021-01-04T23:55:19+05:30", "2021-01-03T00:00:00.000Z", "2021-01-05",
                          "2021-01-04T23:55:19", "garbage", None, "2021-02-30"],
                  lambda c: utc_date(parse_instant(c)))
    assert got == [dt.date(2021, 1, 4), dt.date(2021, 1, 3), dt.date(2021, 1, 5), None, None, None, None]


def test_utc_hour_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-01-04T23:55:19+05:30",)], "v string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        micros = df.select(F.unix_micros(utc_hour(parse_instant(F.col("v"))))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros % 3_600_000_000 == 0
    assert dt.datetime.fromtimestamp(micros / 1e6, dt.timezone.utc) == dt.datetime(2021, 1, 4, 18, 0,
                                                                                     tzinfo=dt.timezone.utc)


def test_numeric_coercion(spark):
    texts = ["12", "12.0", "1e3", "1.5", "12,5", "bad", "", " 7 ", None, "-3.25"]
    assert one_col(spark, texts, to_bigint) == [12, 12, 1000, None, None, None, None, 7, None, None]
    assert one_col(spark, texts, to_double) == [12.0, 12.0, 1000.0, 1.5, None, None, None, 7.0, None, -3.25]
    assert one_col(spark, texts, is_decimal_text) == [True, True, True, True, False, False, False, True, None, True]


def test_case_folding_and_space_stripping(spark):
    got = one_col(spark, ["  Straße\t", "STRASSE", " Ğöl "], lambda c: fold_case(strip_space(c)))
    assert got == ["strasse", "strasse", "ğöl"]


def test_surrogate_keys_are_stable_and_separate_tuples(spark):
    df = spark.createDataFrame([("a|b", None), ("a", "b"), ("a", None), (None, None), ("a", "b")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("t", F.col("x"), F.col("y"))).collect()]
    assert len(set(keys[:4])) == 4
    assert keys[1] == keys[4]
    other = df.select(surrogate_key("u", F.col("x"), F.col("y"))).first()[0]
    assert other != keys[0]
