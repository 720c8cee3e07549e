"""Tests for query plan properties that matter for large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from daytally import BY_DATE
from daytally.operators.joins import join_lookup, stage_lookup
from daytally.plans.analyze import compute_daily_results
from daytally.plans.extract import select_records_for_dates
from daytally.queries import analyses
from daytally.session import using_settings
from daytally.sources.inputs import read_input
from daytally.tables import task_sizes
from tests.support import NO_BROADCAST, assert_rows, get_query_plan


def make_skewed_df(spark, hot_key):
    """Return 30,000 rows in which every third id is `hot_key`."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(30_000, numPartitions=60).select(key.alias("id"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    skewed_df = (
        make_skewed_df(spark, 4)
        .union(make_skewed_df(spark, None))
        .union(make_skewed_df(spark, 5))
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        "nullif(id, 0)::int AS id", "-id AS found"
    )
    expected = skewed_df.join(lookup_df, "id", how).collect()
    with using_settings(spark, NO_BROADCAST):
        assert_rows(
            join_lookup(skewed_df, stage_lookup(lookup_df), ["id"], how), expected
        )


@pytest.mark.parametrize("hot_key", [4, None])
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    settings = {
        **NO_BROADCAST,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with using_settings(spark, settings):
        joined_df = join_lookup(
            make_skewed_df(spark, hot_key), stage_lookup(spark.range(30_000)), ["id"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3 * 30_000 / 32


def test_broadcast_decision_uses_in_memory_size_not_compressed_size(spark):
    keys_df = spark.range(20_000)
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(keys_df, stage_lookup(keys_df), ["id"])
    )
    large_lookup = stage_lookup(keys_df.withColumn("name", F.repeat(F.lit("x"), 3000)))
    assert large_lookup.size_bytes == 20_000 * 3024
    assert "Broadcast" not in get_query_plan(join_lookup(keys_df, large_lookup, ["id"]))


def test_large_partition_is_written_by_many_tasks_and_small_partition_by_one(
    spark, warehouse
):
    date = F.when(F.col("id") % 1000 == 0, "2025-05-02").otherwise("2025-05-01")
    df = spark.range(400_000, numPartitions=16).withColumn("date", date)
    table = warehouse.table("sales", BY_DATE)
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.replace(df)
    file_counts = dict(table.snapshot().files().groupBy("date").count().collect())
    assert file_counts["2025-05-01"] >= 8 and file_counts["2025-05-02"] == 1


@pytest.mark.parametrize(
    ("source_mib", "task_mib"), [(1, 8), (3200, 100), (10**8, 384)]
)
def test_task_size_scales_with_source_size_up_to_limit(
    spark, monkeypatch, source_mib, task_mib
):
    monkeypatch.setattr(
        task_sizes, "source_bytes", lambda _: source_mib * task_sizes.MIB
    )
    settings = task_sizes.write_settings(
        spark.range(1), partitioned=True, rebalanced=True
    )
    assert (
        int(settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"])
        == task_mib * task_sizes.MIB
    )
    assert (
        int(settings["spark.sql.files.maxPartitionBytes"])
        == task_mib * task_sizes.MIB // 3
    )


def test_extract_pushes_down_date_filter(spark, sample_inputs):
    plan = get_query_plan(
        select_records_for_dates(
            read_input(spark, sample_inputs, "product_feed"), ["2025-05-01"]
        )
    )
    assert "EqualTo(date,2025-05-01)" in plan and "received_at" not in plan


def test_analysis_prunes_columns_and_partitions(warehouse, records):
    warehouse.table("sales", BY_DATE).replace(
        records((1, "a", 1.0, "2025-05-01"), (2, "b", 2.0, "2025-05-02"))
    )
    result_df = compute_daily_results(warehouse.read("sales", ["2025-05-01"]))
    assert "ReadSchema: struct<id:bigint,value:double>" in get_query_plan(result_df)
    assert ["date=2025-05-01" in file for file in result_df.inputFiles()] == [True]


@pytest.mark.parametrize(
    "query",
    [
        analyses.overall_stats,
        analyses.period_rollup,
        analyses.daily_trend,
        analyses.daily_volume_check,
        analyses.daily_quality_profile,
        analyses.arrival_delays,
        analyses.analyze_requested_dates,
        analyses.load_reconciliation,
        analyses.top_products_per_day,
        analyses.approx_value_quantiles,
        analyses.approx_frequent_products,
        analyses.daily_total_forecast,
        analyses.product_value_trend,
    ],
)
def test_report_scans_feed_once_and_runs_in_jvm(spark, sample_inputs, query):
    plan = get_query_plan(query(spark, sample_inputs))
    assert len(re.findall(r"Location: .*product_feed", plan)) == 1
    assert "partial_" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_inputs):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(analyses.top_products_per_day(spark, sample_inputs)),
    )


def test_prediction_scans_feed_once_after_training_without_percentile_aggregation(
    spark, sample_inputs
):
    plan = get_query_plan(analyses.expected_value_model(spark, sample_inputs))
    assert (
        len(re.findall(r"Location: .*product_feed", plan)) == 1
        and "percentile_approx" not in plan
    )


def test_file_listing_scans_no_rows(warehouse, records):
    table = warehouse.table("sales", BY_DATE)
    table.replace(records(*[(1, "a", 1.0, " a=b/c%20+")] * 3))
    files_df = table.snapshot().files()
    assert_rows(files_df.select("row_count"), [(3,)])
    assert "Scan parquet" not in get_query_plan(
        files_df
    ) and "Exchange" not in get_query_plan(files_df)
