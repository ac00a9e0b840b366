"""Restartable Structured Streaming jobs over folders of arriving files.

Each job reads a landing folder as a file stream (oldest files first, a
bounded number per micro-batch), keeps its progress in a checkpoint folder
and writes results so that a restart from that folder neither loses nor
repeats rows:

- every micro-batch is added to a ``BatchTable`` under its id. It counts once it
  is complete, so a batch replayed after a crash is neither lost nor added
  twice, and a batch costs the same however large the table is;
- deduplication compares new events with stored ones of the same arrival times;
- upserts and running totals take the latest version per key on reading.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.dates import in_calendar
from kestrel.functions.numbers import parse_decimal
from kestrel.operators.merge import BatchTable
from kestrel.operators.versions import latest_sales
from kestrel.session import write_once

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.LongType()),
        T.StructField("process_id", T.LongType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sales_date", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.FloatType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


# Spark's built-in state store keeps all state in executor memory.
_IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Let a query started inside keep its state in RocksDB unless the session already chose a state store.

    Per-process event times grow with the stream, beyond what executor memory
    holds. RocksDB keeps state on the executors' local disks and checkpoints
    changes to the query's checkpoint folder. A query takes its settings when
    it starts; the session's own are put back afterwards.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # A count of all keys would cost one more lookup for every key written.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    chosen = before["spark.sql.streaming.stateStore.providerClass"] not in (None, _IN_MEMORY_STATE)
    try:
        for key, value in wanted.items():
            if not chosen:
                spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if not chosen:
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _read_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def _run(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Pass everything that has arrived to ``each``, batch by batch."""
    with disk_backed_state(stream.sparkSession):
        query = (
            stream.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .outputMode(mode)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def dedup_events(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 4,
    then: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Pass every distinct event on once, however late it comes, into a table under ``output``.

    Rows equal in all five columns (NULL equal to NULL) are repeats. The
    arrival time is one of them, so a batch is compared only with stored events
    that arrived on its own arrival days, between its first and last of the day. ``then`` gets the new events of each batch with its
    id, and gets them again if the job stopped before it was through.
    """
    columns = EVENT_SCHEMA.names
    table = BatchTable(output, T.StructType([*EVENT_SCHEMA.fields, T.StructField("arrival_day", T.DateType())]))

    def add_new(batch: DataFrame, batch_id: int) -> None:
        done = table.finished(spark)
        if str(batch_id) not in done:
            # The UTC day, so that a restart in another time zone compares the same days.
            day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
            fresh = batch.select(*columns).distinct().withColumn("arrival_day", day)
            if done:
                spans = batch.groupBy(day.alias("arrival_day")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).collect()
                before = table.read(spark).where(F.col("arrival_day").isin([r["arrival_day"] for r in spans]))
                spans = F.broadcast(spark.createDataFrame(spans, "arrival_day date, first timestamp, last timestamp"))
                before = before.join(spans, "arrival_day").where("received_at between first and last").alias("b")
                same = [F.col(f"f.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*columns, "arrival_day"]]
                fresh = fresh.alias("f").join(before, same, "left_anti")
            table.append(batch_id, fresh)
        if then is not None:
            then(table.read(spark, batch_id).select(*columns), batch_id)

    _run(_read_stream(spark, landing, EVENT_SCHEMA, files_per_batch), add_new, checkpoint)
    return table.read(spark).select(*columns)


# Instant from which event times count their seconds: 2026-03-01 00:00:00 UTC.
LOG_ORIGIN_SECONDS = 1_772_323_200


def site_activity_stream(
    spark: SparkSession,
    landing: str,
    machines: DataFrame,
    target_root: str,
    checkpoint: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Count distinct events per site of ``machines`` (machine_id, site) and hour of the event, late ones included.

    Each batch adds the counts of its new events; a site and hour has the sum
    of them. Events without a numeric time or of unknown machines are left out, and
    those with a time beyond the calendar go to ``target_root/quarantine``.
    """
    schema = T.StructType.fromDDL("site string, hour_start timestamp, events bigint")
    counts = BatchTable(f"{target_root}/counts", schema)
    odd = BatchTable(f"{target_root}/quarantine", T.StructType([*EVENT_SCHEMA.fields, T.StructField("reason", T.StringType())]))

    def count(events: DataFrame, batch_id: int) -> None:
        if counts.holds(spark, batch_id):
            return
        seconds = parse_decimal("event_time")
        outside = events.where(~in_calendar(seconds, LOG_ORIGIN_SECONDS))
        if not outside.isEmpty():
            odd.append(batch_id, outside.withColumn("reason", F.lit("event_time lies outside the years 1 to 9999")))
        hour = F.floor(seconds / 3600)
        known = events.where(in_calendar(seconds, LOG_ORIGIN_SECONDS)).withColumn("hour", hour).join(machines, "machine_id")
        per_hour = known.groupBy("site", "hour").agg(F.count("*").alias("events"))
        counts.append(batch_id, per_hour.withColumn("hour_start", F.timestamp_seconds(F.col("hour") * 3600 + LOG_ORIGIN_SECONDS)))

    dedup_events(spark, landing, f"{target_root}/events", checkpoint, files_per_batch, then=count)
    return counts.read(spark).groupBy("site", "hour_start").agg(F.sum("events").alias("events"))


def upsert_latest_sales(
    spark: SparkSession,
    landing: str,
    target_root: str,
    checkpoint: str,
    files_per_batch: int = 8,
) -> DataFrame:
    """Upsert each micro-batch by id into a table of the latest sale lines."""
    table = BatchTable(target_root, SALES_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        if not table.holds(spark, batch_id):
            table.append(batch_id, latest_sales(batch.select(*SALES_SCHEMA.names)))

    _run(_read_stream(spark, landing, SALES_SCHEMA, files_per_batch), add, checkpoint)
    return latest_sales(table.read(spark).drop("batch"))


def sorted_pair_stats(times: Column) -> Column:
    """Pair sum and pair count of a sorted array of times, in one pass.

    Walking the sorted array, the element at index j adds
    ``t_j * j - (sum of earlier elements)`` to the sum (tied elements add 0)
    and, as pairs, the index of the first element equal to it. Returns a
    struct with fields ``s`` (pair sum) and ``p`` (pair count).
    """
    init = F.struct(
        F.lit(0).alias("i"),
        F.lit(0.0).alias("prefix"),
        F.lit(0).alias("first"),
        F.lit(None).cast("double").alias("prev"),
        F.lit(0.0).alias("s"),
        F.lit(0).cast("bigint").alias("p"),
    )

    def step(acc: Column, x: Column) -> Column:
        first = F.when(acc["prev"].isNull() | (x != acc["prev"]), acc["i"]).otherwise(acc["first"])
        return F.struct(
            (acc["i"] + 1).alias("i"),
            (acc["prefix"] + x).alias("prefix"),
            first.alias("first"),
            x.alias("prev"),
            (acc["s"] + x * acc["i"] - acc["prefix"]).alias("s"),
            (acc["p"] + first).alias("p"),
        )

    return F.aggregate(times, init, step)


def process_time_stream(
    spark: SparkSession,
    landing: str,
    target_root: str,
    checkpoint: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Maintain the mean pair duration per machine from an event stream, late rows included.

    A streaming aggregation keeps the event times of each process (machine and
    run) in Spark's state store. Each batch adds the new pair sum and pair count
    of every process that it touched; the latest batch of a process counts. No
    watermark drops rows, so a late event still pairs with the earlier events of
    its process.
    """
    table = BatchTable(target_root, T.StructType.fromDDL("machine_id bigint, process_id bigint, pair_sum double, pairs bigint"))
    usable = (
        _read_stream(spark, landing, EVENT_SCHEMA, files_per_batch)
        .withColumn("event_seconds", parse_decimal("event_time"))
        .dropna(subset=["machine_id", "process_id", "event_seconds"])
    )
    per_process = usable.groupBy("machine_id", "process_id").agg(F.collect_list("event_seconds").alias("times"))

    def add(batch: DataFrame, batch_id: int) -> None:
        if not table.holds(spark, batch_id):
            found = batch.withColumn("stats", sorted_pair_stats(F.array_sort("times")))
            table.append(batch_id, found.select("machine_id", "process_id", F.col("stats.s").alias("pair_sum"), F.col("stats.p").alias("pairs")))

    _run(per_process, add, checkpoint, mode="update")
    latest = [F.max_by(c, F.col("batch").cast("long")).alias(c) for c in ("pair_sum", "pairs")]
    means = (
        table.read(spark)
        .groupBy("machine_id", "process_id")
        .agg(*latest)
        .groupBy("machine_id")
        .agg((F.sum("pair_sum") / F.nullif(F.sum("pairs"), F.lit(0))).alias("processing_time"))
        .where("processing_time is not null")
    )
    return write_once(means, "process-time-means")
