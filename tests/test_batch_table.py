"""Tables of batches: packing changes no answer, and a stop at any moment loses and doubles nothing."""

from __future__ import annotations

import json
import os
from threading import Thread

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import merge
from kestrel.operators.merge import BatchTable
from kestrel.plans.sales_history import keep_sales_table
from kestrel.session import list_names

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def batch(spark, i):
    return spark.createDataFrame([(i, None), (i, "same"), (i, "same")], SCHEMA)


def rows(df):
    return sorted(df.select("k", "v", "batch").collect(), key=str)


def data_files(root):
    return sorted(f"{folder}/{n}" for folder, _, names in os.walk(f"{root}/data") for n in names if n.endswith(".parquet"))


def test_packing_keeps_rows_and_deletes_replaced_files(spark, tmp_path):
    table = BatchTable(str(tmp_path), SCHEMA)
    for i in range(6):
        table.append(i, batch(spark, i))
    before = rows(table.read(spark))
    assert len(before) == 18 and len(data_files(tmp_path)) >= 6
    table.pack(spark)
    assert rows(table.read(spark)) == before and len(data_files(tmp_path)) == 1
    assert rows(table.read(spark, 3)) == [r for r in before if r["batch"] == "3"]
    table.append(3, batch(spark, 99))  # held already
    again = BatchTable(str(tmp_path), SCHEMA)
    again.append(6, batch(spark, 6))
    assert again.finished(spark) == set("0123456") and len(rows(again.read(spark))) == 21
    again.pack(spark)  # leaves the file of the run before in storage
    assert len(rows(table.read(spark))) == 21 and len(data_files(tmp_path)) == 2


def test_several_tasks_can_read_one_packed_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "ROW_GROUP", 50_000)
    table = BatchTable(str(tmp_path), SCHEMA)
    for i in range(2):
        table.append(i, spark.range(10_000).select(F.col("id").cast("int").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v")))
    table.pack(spark)
    (file,) = data_files(tmp_path)
    assert pq.ParquetFile(file).num_row_groups > 1 and table.read(spark).count() == 20_000


def test_stopped_writers_leave_no_trace(spark, tmp_path, monkeypatch):
    table = BatchTable(str(tmp_path), SCHEMA)
    for i in range(3):
        table.append(i, batch(spark, i))
    before = rows(table.read(spark))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(merge, "create_file", stop)
        table.pack(spark)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(merge, "delete_file", stop)
        table.pack(spark)  # stopped after the log entry, before the old files went
    (tmp_path / "log" / "000000000005.json").write_text(json.dumps({"batches": ["9"], "files": {}})[:20])  # a broken entry made up for the test
    again = BatchTable(str(tmp_path), SCHEMA)
    assert rows(again.read(spark)) == before and again.finished(spark) == set("012")
    again.append(9, batch(spark, 9))
    assert len(rows(table.read(spark))) == 12


def test_small_files_are_packed_without_being_asked(spark, tmp_path):
    table = BatchTable(str(tmp_path), SCHEMA, pack_at=8)
    for i in range(20):
        table.append(i, batch(spark, i).coalesce(1))
    assert len(data_files(tmp_path)) < 8 and len(rows(table.read(spark))) == 60


def test_kept_sales_table_after_stops(spark, odd_dir, tmp_path):
    sales = spark.read.parquet(f"{odd_dir}/product_sales.parquet").withColumn("m", F.month("loaded_at"))
    months = [str(m) for m in range(1, 13)]

    def rows_of(month, broken=None):
        if month == broken:
            raise RuntimeError("stopped")
        return sales.where(f"m = {month}").drop("m")

    for broken in ("5", "9"):
        with pytest.raises(RuntimeError):
            keep_sales_table(spark, months, lambda m: rows_of(m, broken), str(tmp_path), pack_every=3)
    got, want = keep_sales_table(spark, months, rows_of, str(tmp_path), pack_every=3), sales.drop("m")
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_appends_list_the_log_once(spark, tmp_path, monkeypatch):
    listed = []
    monkeypatch.setattr(merge, "list_names", lambda spark, path: listed.append(path) or list_names(spark, path))
    BatchTable(str(tmp_path), SCHEMA).append(0, batch(spark, 0))
    table, other = BatchTable(str(tmp_path), SCHEMA), BatchTable(str(tmp_path), SCHEMA)
    listed.clear()
    for i in range(1, 5):
        (table if i % 2 else other).append(i, batch(spark, i))
    assert len(listed) == 2 and table.finished(spark) == other.finished(spark) == set("01234")


def test_batches_are_added_while_files_are_packed(spark, tmp_path, monkeypatch):
    table = BatchTable(str(tmp_path), SCHEMA, pack_at=4)
    opened, read_files = [], BatchTable._open

    def open_slowly(self, spark, files):
        opened.append(len(files))
        if len(opened) == 1:
            late = Thread(target=table.append, args=("late", batch(spark, 9)), daemon=True)
            late.start()
            late.join(60)
            assert not late.is_alive()
        return read_files(self, spark, files)

    monkeypatch.setattr(BatchTable, "_open", open_slowly)
    for i in range(4):
        table.append(i, batch(spark, i).coalesce(1))
    assert len(opened) == 1 and table.finished(spark) == {*"0123", "late"}
    assert len(rows(table.read(spark))) == 15
