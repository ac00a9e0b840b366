"""Small made-up tables for values that are easily lost: fractions, near ties, quotes and absent partitions."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from kestrel.operators.validation import split_machine_events, split_sales
from kestrel.plans.machines import approx_process_time_quantiles_per_site
from kestrel.plans.profiles import profile_column
from kestrel.plans.sales import top_products_by_revenue_per_category
from kestrel.sources.quoted_csv import read_quoted_csv
from kestrel.streaming.jobs import site_activity_stream


def test_site_quantiles_cover_all_machines_of_a_site(spark, tmp_path):
    events = [(m, p, "end", str(t), "2026-03-01") for m, p, times in [(1, 1, (0, 1, 4)), (2, 1, (0, 10)), (3, 5, (2, 9)), (4, 1, (0, 1))] for t in times]
    table = spark.createDataFrame(events, "machine_id long, process_id long, activity_type string, event_time string, at string")
    table.withColumn("received_at", F.col("at").cast("timestamp")).drop("at").write.parquet(f"{tmp_path}/machine_events.parquet")
    spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "machine_id long, site string").write.parquet(f"{tmp_path}/machines.parquet")
    got = {r["site"]: (r["pairs"], r["p50"], r["p90"]) for r in approx_process_time_quantiles_per_site(spark, str(tmp_path)).collect()}
    assert got == {"A": (4, 3.0, 10.0), None: (1, 7.0, 7.0)}


def test_revenues_within_rounding_rank_by_product(spark, tmp_path):
    sales = [(i, p, "2024-01-01", q, price) for i, (p, q, price) in enumerate([(2, 100_000_000, 1.0), (2, 1, 0.01), (1, 100_000_000, 1.0), (3, 1, 5.0)])]
    table = spark.createDataFrame(sales, "id long, product_id long, sales_date string, quantity int, price float")
    table.withColumn("loaded_at", F.lit("2024-01-02").cast("timestamp")).write.parquet(f"{tmp_path}/product_sales.parquet")
    names = spark.createDataFrame([(i, f"p{i}", "tools", 1.0) for i in (1, 2, 3)], "product_id long, product_name string, category string, list_price float")
    names.write.parquet(f"{tmp_path}/products.parquet")
    ranked = top_products_by_revenue_per_category(spark, str(tmp_path)).orderBy("rank_in_category").collect()
    assert [r["product_id"] for r in ranked] == [1, 2, 3]


@pytest.mark.parametrize("range_bytes", [97, 5000, 1 << 20])
def test_one_quoted_file_is_read_by_many_tasks(spark, tmp_path, range_bytes):
    rng = random.Random(4)
    pieces = ['"', ",", "\n", "\r\n", "\r", "a", "\\", "\\N", "é", " ", '",\n"']
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.choice([1, 3, 200]))) for _ in range(400))]
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for t in texts]
    path = tmp_path / "one.csv"
    path.write_text("n,text\r\n" + "".join(f"{i},{t}\r\n" for i, t in enumerate(quoted)), newline="")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType())])
    for ending in ("", "900,last"):  # also without a line break at the end
        with path.open("a") as out:
            out.write(ending)
        got = read_quoted_csv(spark, str(path), schema, range_bytes=range_bytes)
        assert sorted(map(tuple, got.collect())) == list(enumerate(texts)) + [(900, "last")] * bool(ending)
    assert got.rdd.getNumPartitions() == -(-path.stat().st_size // range_bytes)


def test_splits_without_rows(spark, odd_dir, tmp_path):
    sales, events = (spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0) for name in ("product_sales", "machine_events"))
    for split in (split_sales(spark, sales, f"{tmp_path}/sales"), split_machine_events(spark, events, f"{tmp_path}/events")):
        assert split.valid.count() == split.quarantine.count() == 0


def test_profile_of_odd_and_absent_values(spark):
    table = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (float("nan"),), (None,)], "v double")
    assert tuple(profile_column(table, "v").first()) == (6, 1, 2, 3)
    assert tuple(profile_column(table.limit(0), "v").first()) == (0, 0, 0, 0)
