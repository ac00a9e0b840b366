"""Plan shapes and storage layouts that the jobs rely on for scale."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from kestrel.plans import cities, machines, points, sales
from kestrel.session import data_file_count


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(cities.top_cities_per_country(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = sales.filter_compare(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "quantity" in plan and "price" in plan


def test_projection_is_pruned(spark, sf001):
    plan = plan_of(sales.map_rows(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "loaded_at" not in scan and "sales_date" not in scan


def test_broadcast_join_keeps_events_in_place(spark, sf001):
    plan = plan_of(machines.broadcast_join(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_no_single_partition_windows(spark, sf001):
    for job in (sales.row_number_ranked, sales.product_price_moving_average, machines.avg_process_time_per_machine):
        plan = plan_of(job(spark, sf001))
        big = [line for line in plan.splitlines() if "SinglePartition" in line]
        assert not big, job.__name__


def test_no_python_in_row_paths(spark, sf001):
    for job in (sales.product_price_moving_average, machines.avg_process_time_per_machine, points.knn_join):
        plan = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_bucketed_join_has_no_exchange(spark, sf001):
    plan = plan_of(sales.bucketed_write(spark, sf001))
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_repartition_puts_each_x_in_one_part(spark, sf001):
    df = points.repartition_table(spark, sf001)
    assert df.rdd.getNumPartitions() == 64
    per_x = df.select("x", F.spark_partition_id().alias("p")).distinct().groupBy("x").count()
    assert per_x.filter("count > 1").count() == 0


def test_compaction_writes_at_most_four_files(spark, sf001):
    df = cities.compact_files(spark, sf001)
    path = df.inputFiles()[0].rsplit("/", 1)[0]
    assert data_file_count(spark, path) <= 4


def test_partitioned_write_has_folder_per_value(spark, odd_dir):
    df = machines.partitioned_write_end_events(spark, odd_dir)
    folder = df.inputFiles()[0].split("/activity_type=")[0].replace("file:", "")
    names = {os.path.basename(p) for p in glob.glob(f"{folder}/activity_type=*")}
    assert "activity_type=end" in names and "activity_type=__HIVE_DEFAULT_PARTITION__" in names
    assert any(n.startswith("activity_type=end") and n != "activity_type=end" for n in names)


def test_validation_splits_cover_the_input(spark, odd_dir):
    from kestrel.operators.validation import split_machine_events, split_sales
    from kestrel.session import scratch_path

    ev = spark.read.parquet(f"{odd_dir}/machine_events.parquet")
    split = split_machine_events(spark, ev, scratch_path(spark, "test-split"))
    assert split.valid.count() + split.quarantine.count() == ev.count()
    assert split.quarantine.filter(F.col("reason").isNull()).count() == 0
    s = spark.read.parquet(f"{odd_dir}/product_sales.parquet")
    ss = split_sales(spark, s, scratch_path(spark, "test-split-sales"))
    assert ss.valid.count() + ss.quarantine.count() == s.count()


def test_cached_copy_is_released(spark, sf001):
    machines.cached_reuse(spark, sf001).collect()
    cached = spark.sparkContext._jsc.sc().getPersistentRDDs()
    assert cached.size() == 0


def test_only_large_groups_take_the_segmented_path(spark):
    from kestrel.operators.windows import running_count_before

    # Made-up table: group 1 holds 300 rows, the others a few each.
    rows = [(1, float(i % 17)) for i in range(300)] + [(g, float(i)) for g in range(2, 40) for i in range(3)]
    df = spark.createDataFrame(rows, "g bigint, t double")
    plain, _ = running_count_before(df, ["g"], "t", "lo")
    plain_plan = plan_of(plain)
    assert "rangepartitioning" not in plain_plan.lower()
    assert "Exchange hashpartitioning(g" in plain_plan
    mixed, _ = running_count_before(df, ["g"], "t", "lo", hot_rows=100)
    mixed_plan = plan_of(mixed)
    # The hot group's part is read back from its written copy; the rest is a plain window.
    assert "FileScan parquet" in mixed_plan and "BroadcastHashJoin" in mixed_plan
    assert mixed.filter(F.col("g") == 1).count() == 300
    assert mixed.count() == plain.count() == len(rows)
