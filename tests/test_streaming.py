"""Streaming and merge jobs: stop part way, restart from saved progress, compare with a batch answer."""

from __future__ import annotations

import os
import tempfile

from compare import assert_rows_match, rows_of as rows_of_table
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from kestrel.functions.numbers import parse_decimal
from kestrel.operators.merge import BatchTable
from kestrel.operators.versions import latest_sales
from kestrel.plans.sales_history import merge_sales_batches
from kestrel.streaming import jobs


def land(df, time_col, path, unit="day", upto=None, after=None):
    """Append ``df`` to ``path`` as one file per ``unit`` of ``time_col``, oldest first."""
    keyed = df.withColumn("__d", F.date_trunc(unit, time_col)).persist()
    buckets = sorted(r[0] for r in keyed.select("__d").distinct().collect())
    for b in buckets:
        if (upto is not None and b > upto) or (after is not None and b <= after):
            continue
        keyed.filter(F.col("__d") == F.lit(b)).drop("__d").coalesce(1).write.mode("append").parquet(path)
    keyed.unpersist()
    return buckets


def brute_pairs(times):
    pairs = [(a, b) for a in times for b in times if b > a]
    return float(sum(b - a for a, b in pairs)), len(pairs)


def odd_events(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "machine_events.parquet"))


def test_dedup_restart_passes_each_row_once(spark, odd_dir):
    ev = odd_events(spark, odd_dir)
    root = tempfile.mkdtemp()
    weeks = sorted(r[0] for r in ev.select(F.date_trunc("week", "received_at")).distinct().collect())
    middle = weeks[len(weeks) // 2]
    land(ev, "received_at", f"{root}/in", unit="week", upto=middle)
    jobs.dedup_events(spark, f"{root}/in", f"{root}/out", f"{root}/progress", files_per_batch=3)
    land(ev, "received_at", f"{root}/in", unit="week", after=middle)
    got = jobs.dedup_events(spark, f"{root}/in", f"{root}/out", f"{root}/progress", files_per_batch=3)
    assert_rows_match(rows_of_table(got), rows_of_table(ev.distinct()))


@pytest.mark.parametrize("files", [1, 4, 16])
def test_dedup_loses_nothing_when_days_are_spread_over_files(spark, odd_dir, files):
    ev = odd_events(spark, odd_dir)
    root = tempfile.mkdtemp()
    ev.repartition(files).write.parquet(f"{root}/in")
    jobs.dedup_events(spark, f"{root}/in", f"{root}/out", f"{root}/progress", files_per_batch=3)
    ev.limit(500).write.mode("append").parquet(f"{root}/in")  # late repeats after a restart
    got = jobs.dedup_events(spark, f"{root}/in", f"{root}/out", f"{root}/progress", files_per_batch=3)
    assert_rows_match(rows_of_table(got), rows_of_table(ev.distinct()))


def test_dedup_compares_only_events_of_the_same_arrival_times(spark, tmp_path, monkeypatch):
    events = spark.range(2000).selectExpr("id machine_id", "id process_id", "'start' activity_type", "'1' event_time", "timestamp_seconds(1772323200 + id) received_at")
    for lo in range(0, 2000, 500):  # one day's events in four files; each repeats the last 10 of the file before
        events.where(f"machine_id between {lo - 10} and {lo + 499}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    compared, join = [], DataFrame.join

    def counted(left, right, on=None, how=None):
        if how == "left_anti":
            compared.append(right.count())
        return join(left, right, on, how)

    monkeypatch.setattr(DataFrame, "join", counted)
    got = jobs.dedup_events(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress", files_per_batch=1)
    assert got.exceptAll(events).isEmpty() and got.count() == 2000 and compared == [10, 10, 10]


def test_latest_upsert_restart(spark, odd_dir):
    s = spark.read.parquet(os.path.join(odd_dir, "product_sales.parquet"))
    root = tempfile.mkdtemp()
    months = sorted(r[0] for r in s.select(F.date_trunc("month", "loaded_at")).distinct().collect())
    cut = months[len(months) // 3]
    land(s, "loaded_at", f"{root}/in", unit="month", upto=cut)
    jobs.upsert_latest_sales(spark, f"{root}/in", f"{root}/target", f"{root}/progress", files_per_batch=5)
    land(s, "loaded_at", f"{root}/in", unit="month", after=cut)
    got = jobs.upsert_latest_sales(spark, f"{root}/in", f"{root}/target", f"{root}/progress", files_per_batch=8)
    assert_rows_match(rows_of_table(got), rows_of_table(latest_sales(s)))


def test_stream_pair_stats_match_formula(spark):
    rows = [([1.0, 2.0, 4.0],), ([1.0, 1.0, 4.0],), ([5.0],), ([],), ([3.0, 3.0],)]
    df = spark.createDataFrame(rows, "t array<double>")
    got = [(r["s"]["s"], r["s"]["p"]) for r in df.select(jobs.sorted_pair_stats(F.array_sort("t")).alias("s")).collect()]
    assert got == [brute_pairs(r[0]) for r in rows] == [(6.0, 3), (6.0, 2), (0.0, 0), (0.0, 0), (0.0, 0)]


def test_merge_stops_and_resumes_without_repeats(spark, odd_dir):
    s = spark.read.parquet(os.path.join(odd_dir, "product_sales.parquet"))
    root = tempfile.mkdtemp()
    cutoff = F.to_timestamp(F.lit("2024-01-01 00:00:00"))
    later = s.filter(F.col("loaded_at") >= cutoff).withColumn("load_month", F.date_format("loaded_at", "yyyy-MM"))
    later.write.partitionBy("load_month").parquet(f"{root}/in")
    months = sorted(str(r[0]) for r in spark.read.parquet(f"{root}/in").select("load_month").distinct().collect())

    def rows_of(month):
        return spark.read.schema(s.schema).parquet(f"{root}/in/load_month={month}")

    initial = s.filter(F.col("loaded_at") < cutoff)
    merge_sales_batches(spark, initial, months, rows_of, f"{root}/state", stop_after=7)
    assert BatchTable(f"{root}/state", s.schema).finished(spark) == {"initial", *months[:7]}
    got = merge_sales_batches(spark, initial, months, rows_of, f"{root}/state")
    stored = BatchTable(f"{root}/state", s.schema).read(spark).groupBy("batch").count()
    want = later.groupBy(F.col("load_month").alias("batch")).count()
    assert stored.where("batch != 'initial'").exceptAll(want).isEmpty() and stored.count() == len(months) + 1
    assert_rows_match(rows_of_table(got), rows_of_table(latest_sales(s)))


def test_site_activity_restart_corrects_past_hours(spark, odd_dir):
    ev = odd_events(spark, odd_dir)
    machines = spark.read.parquet(os.path.join(odd_dir, "machines.parquet")).select("machine_id", "site")
    root = tempfile.mkdtemp()
    weeks = sorted(r[0] for r in ev.select(F.date_trunc("week", "received_at")).distinct().collect())
    for part in ({"upto": weeks[1]}, {"after": weeks[1]}):
        land(ev, "received_at", f"{root}/in", unit="week", **part)
        got = jobs.site_activity_stream(spark, f"{root}/in", machines, f"{root}/out", f"{root}/progress", files_per_batch=2)
    hour = F.expr("timestamp'2026-03-01 00:00:00Z'") + F.make_dt_interval(hours=F.floor(parse_decimal("event_time") / 3600).cast("int"))
    want = ev.distinct().withColumn("hour_start", hour).where("hour_start is not null").join(machines, "machine_id")
    assert_rows_match(rows_of_table(got), rows_of_table(want.groupBy("site", "hour_start").count()))
