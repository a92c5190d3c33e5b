"""Plan shapes and stored-table invariants."""

import pytest

from stellate.operators import keep_first
from stellate.plans import baskets, lake, quality, retail, sales
from stellate.sources import TargetPopulatedError, write_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

PLANNED = [retail.snowflake_fact_transaction, retail.star_fact_transaction, retail.snowflake_dim_customer,
           lake.lake_staging_final, lake.lake_fact_sale_product, lake.lake_revenue_by_city_month,
           sales.sales_rollup_geo_time, sales.running_customer_revenue, sales.purchase_gap_stats,
           sales.daily_revenue_moving_average, sales.monthly_cohort_retention, quality.column_profile,
           quality.retail_transactions_validate, quality.referential_integrity_report, baskets.basket_pair_counts]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian_product(spark, small, job):
    plan = physical(job(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_first_row_selection_limits_before_the_shuffle(spark, small):
    tx = spark.read.parquet(f"{small}/shop_transactions.parquet")
    plan = keep_first(tx, ["TransactionID"], ["_ord"])._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = physical(retail.snowflake_dim_country(spark, small))
    assert "ReadSchema: struct<Country:string>" in plan


def test_fail_mode_refuses_a_populated_table(spark, tmp_path):
    df = spark.range(3)
    path = str(tmp_path / "t")
    assert write_table(df, path).rows == 3
    with pytest.raises(TargetPopulatedError):
        write_table(df, path)
    assert spark.read.parquet(path).count() == 3


def test_results_do_not_depend_on_partitioning(spark, small):
    before = sorted(tuple(r) for r in sales.running_customer_revenue(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(tuple(r) for r in sales.running_customer_revenue(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert [r[:4] for r in before] == [r[:4] for r in after]
    assert all(abs(a[4] - b[4]) < 1e-6 for a, b in zip(before, after))


def test_results_do_not_depend_on_session_time_zone(spark, small):
    from stellate.plans import feed
    from stellate.streaming import feed_stream
    jobs = [lake.lake_sales_clean, retail.snowflake_dim_date, retail.star_fact_transaction,
            feed.feed_health_hourly, feed_stream.stream_late_messages, sales.daily_revenue_moving_average]

    def snapshot():
        return {job.__name__: sorted(str(tuple(r)) for r in job(spark, small).collect()) for job in jobs}
    in_utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in in_utc:
        if name == "feed_health_hourly":
            assert len(in_utc[name]) == len(elsewhere[name])
        else:
            assert in_utc[name] == elsewhere[name], name


@pytest.mark.parametrize("job_name", ["rfm_scores", "customer_entity_resolution", "lake_staging_final",
                                      "dim_customer_history"])
def test_layout_sensitive_jobs_do_not_depend_on_partitioning(spark, small, job_name):
    from stellate.plans import entities, scd
    job = {"rfm_scores": sales.rfm_scores, "customer_entity_resolution": entities.customer_entity_resolution,
           "lake_staging_final": lake.lake_staging_final, "dim_customer_history": scd.dim_customer_history}[job_name]

    def snapshot():
        # Sums of doubles may differ in their last bits with the summation order, so floats are rounded.
        return sorted(str(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
                      for r in job(spark, small).collect())
    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after
