"""Jobs over the machine process log and the machine catalogue.

The log holds one row per event with its time as text, delivered at
least once. Durations use the pair formula of ``kestrel.operators.durations``,
which needs no self-join.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.numbers import parse_decimal
from kestrel.operators.durations import (
    avg_process_time,
    avg_process_time_text_order,
    pair_duration_quantiles,
    process_pair_stats,
)
from kestrel.operators.relational import broadcast_if_small, cogroup as cogroup_sides, distinct_pairs
from kestrel.operators.validation import split_machine_events, usable_machine_events
from kestrel.session import read_table, scratch_path
from kestrel.sources.files import jdbc_round_trip, json_round_trip, partitioned_write, read_partition


def machine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machine_events")


def machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machines")


# Largest catalogue copied whole to every executor; a bigger one is joined
# by shuffling instead.
CATALOGUE_BROADCAST_ROWS = 2_000_000

# Usable-event filter in SQL: keys present, time a finite decimal after trimming.
USABLE_SQL = r"""
SELECT machine_id, process_id, activity_type,
       CAST(regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS DOUBLE) AS event_seconds, received_at
FROM machine_events
WHERE machine_id IS NOT NULL AND process_id IS NOT NULL AND event_time IS NOT NULL
  AND regexp_full_match(regexp_replace(event_time, '^\s+|\s+$', '', 'g'),
                        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""


def avg_process_time_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration of strictly ordered event pairs of each process, per machine."""
    usable = usable_machine_events(machine_events(spark, data_dir))
    return avg_process_time(usable, "machine_id", "process_id", "event_seconds")


AVG_PROCESS_TIME_PER_MACHINE_SQL = f"""
WITH u AS ({USABLE_SQL})
SELECT a.machine_id, avg(b.event_seconds - a.event_seconds) AS processing_time
FROM u a JOIN u b ON a.machine_id = b.machine_id AND a.process_id = b.process_id
                 AND b.event_seconds > a.event_seconds
GROUP BY a.machine_id
"""


def approx_process_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: exact pair count, and pair durations near the median and 90th percentile.

    Pairs are those of ``avg_process_time_per_machine``. Each returned
    duration is one of the machine's pair durations whose rank is within 1%
    of the pair count from the quantile's rank.
    """
    usable = usable_machine_events(machine_events(spark, data_dir))
    return pair_duration_quantiles(
        usable, "machine_id", "process_id", "event_seconds", (0.5, 0.9), ("p50", "p90"), rank_error=0.01
    )


def avg_process_time_text_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events paired by comparing their raw time text, differences taken as numbers."""
    return avg_process_time_text_order(
        machine_events(spark, data_dir), "machine_id", "process_id", "event_time"
    )


AVG_PROCESS_TIME_TEXT_ORDER_SQL = r"""
WITH e AS (
  SELECT machine_id, process_id, event_time,
         CASE WHEN regexp_full_match(regexp_replace(event_time, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num
  FROM machine_events
  WHERE machine_id IS NOT NULL AND process_id IS NOT NULL AND event_time IS NOT NULL)
SELECT a.machine_id, avg(b.num - a.num) AS processing_time
FROM e a JOIN e b ON a.machine_id = b.machine_id AND a.process_id = b.process_id
                 AND b.event_time > a.event_time
GROUP BY a.machine_id
"""


def process_time_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pair duration per site over all catalogued machines there, and how many gave pairs."""
    usable = usable_machine_events(machine_events(spark, data_dir))
    per_machine = (
        process_pair_stats(usable, "machine_id", "process_id", "event_seconds")
        .groupBy("machine_id")
        .agg(F.sum("pair_sum").alias("pair_sum"), F.sum("pairs").alias("pairs"))
        .filter(F.col("pairs") > 0)
    )
    catalogue = broadcast_if_small(machines(spark, data_dir).select("machine_id", "site"), CATALOGUE_BROADCAST_ROWS)
    return (
        per_machine.join(catalogue, "machine_id", "inner")
        .groupBy("site")
        .agg(
            (F.sum("pair_sum") / F.sum("pairs")).alias("processing_time"),
            F.count(F.lit(1)).alias("machines"),
        )
    )


PROCESS_TIME_PER_SITE_SQL = f"""
WITH u AS ({USABLE_SQL}),
p AS (SELECT a.machine_id, b.event_seconds - a.event_seconds AS d
      FROM u a JOIN u b ON a.machine_id = b.machine_id AND a.process_id = b.process_id
                       AND b.event_seconds > a.event_seconds)
SELECT m.site, avg(p.d) AS processing_time, count(DISTINCT p.machine_id) AS machines
FROM p JOIN machines m ON m.machine_id = p.machine_id GROUP BY m.site
"""


def approx_process_time_quantiles_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: exact pair count, and pair durations near the median and 90th percentile of its machines together.

    Machines without a site form a group of their own; machines missing in the catalogue count nowhere.
    """
    usable = usable_machine_events(machine_events(spark, data_dir))
    catalogue = broadcast_if_small(machines(spark, data_dir).select("machine_id", "site"), CATALOGUE_BROADCAST_ROWS)
    # The selection leaves out NULL groups, so a site travels as text that starts with a mark.
    runs = usable.join(catalogue, "machine_id").select(
        F.coalesce(F.concat(F.lit("="), "site"), F.lit("")).alias("place"),
        F.concat_ws(":", "machine_id", "process_id").alias("run"),
        "event_seconds",
    )
    found = pair_duration_quantiles(runs, "place", "run", "event_seconds", (0.5, 0.9), ("p50", "p90"), rank_error=0.01)
    site = F.when(F.col("place") != "", F.substring("place", 2, 1_000_000)).alias("site")
    return found.select(site, "pairs", "p50", "p90")


# Instant from which event times count their seconds.
LOG_ORIGIN = "2026-03-01T00:00:00Z"
LATE_SECONDS = 86_400


def late_event_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day (UTC): events with a known time, and how many arrived over a day after they happened."""
    seconds = parse_decimal("event_time")
    arrived = F.unix_micros("received_at")
    origin = F.unix_micros(F.lit(LOG_ORIGIN).cast("timestamp"))
    late = arrived - origin - F.round(seconds * 1e6) > LATE_SECONDS * 1e6
    return (
        machine_events(spark, data_dir)
        .where(seconds.isNotNull())
        .groupBy(F.date_from_unix_date(F.floor(arrived / 86_400_000_000).cast("int")).alias("arrival_day"))
        .agg(F.count("*").alias("events"), F.count_if(late).alias("late_events"))
        .withColumn("late_share", F.col("late_events") / F.col("events"))
    )


LATE_EVENT_SHARE_PER_DAY_SQL = r"""
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS arrival_day, count(*) AS events,
       count(*) FILTER (epoch_us(received_at) - epoch_us(TIMESTAMP '2026-03-01 00:00:00') - round(s * 1e6) > 86400e6) AS late_events,
       count(*) FILTER (epoch_us(received_at) - epoch_us(TIMESTAMP '2026-03-01 00:00:00') - round(s * 1e6) > 86400e6) / count(*) AS late_share
FROM (SELECT received_at, CAST(t AS DOUBLE) AS s
      FROM (SELECT received_at, regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS t FROM machine_events)
      WHERE regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
GROUP BY 1
"""


def validate_machine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable events with a numeric time; the rest go to a quarantine with a reason."""
    split = split_machine_events(spark, machine_events(spark, data_dir), scratch_path(spark, "events-validated"))
    return split.valid


VALIDATE_MACHINE_EVENTS_SQL = USABLE_SQL


def cached_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two counts answered from one cached copy of the usable events, released afterwards."""
    usable = usable_machine_events(machine_events(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_events = usable.count()
        n_machines = usable.select("machine_id").distinct().count()
    finally:
        usable.unpersist()
    schema = T.StructType(
        [T.StructField("usable_events", T.LongType()), T.StructField("machines", T.LongType())]
    )
    return spark.createDataFrame([(n_events, n_machines)], schema)


CACHED_REUSE_SQL = f"""
SELECT count(*) AS usable_events, count(DISTINCT machine_id) AS machines FROM ({USABLE_SQL})
"""


def broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site and model attached to every event; the catalogue, size-checked, goes to every executor."""
    catalogue = broadcast_if_small(
        machines(spark, data_dir).select("machine_id", "site", "model"), CATALOGUE_BROADCAST_ROWS
    )
    return (
        machine_events(spark, data_dir)
        .join(catalogue, "machine_id", "inner")
        .select("machine_id", "process_id", "event_time", "site", "model")
    )


BROADCAST_JOIN_SQL = """
SELECT e.machine_id, e.process_id, e.event_time, m.site, m.model
FROM machine_events e JOIN machines m ON e.machine_id = m.machine_id
"""


def cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of a distinct site and a distinct model of the catalogue."""
    return distinct_pairs(machines(spark, data_dir), "site", "model")


CROSS_JOIN_SQL = """
SELECT s.site, m.model FROM (SELECT DISTINCT site FROM machines) s,
                            (SELECT DISTINCT model FROM machines) m
"""


def cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine id of either table: its catalogued models and its distinct logged activities."""
    return cogroup_sides(
        machines(spark, data_dir),
        machine_events(spark, data_dir),
        "machine_id",
        F.array_sort(F.collect_list("model")),
        F.array_sort(F.collect_set("activity_type")),
        "models",
        "activities",
    )


COGROUP_SQL = """
WITH m AS (SELECT machine_id, list_sort(list(model) FILTER (WHERE model IS NOT NULL)) AS models
           FROM machines GROUP BY machine_id),
     e AS (SELECT machine_id,
                  list_sort(list(DISTINCT activity_type) FILTER (WHERE activity_type IS NOT NULL)) AS activities
           FROM machine_events GROUP BY machine_id)
SELECT coalesce(m.machine_id, e.machine_id) AS machine_id,
       coalesce(m.models, []::VARCHAR[]) AS models, coalesce(e.activities, []::VARCHAR[]) AS activities
FROM m FULL OUTER JOIN e ON m.machine_id IS NOT DISTINCT FROM e.machine_id
"""

# Activity phases of a process run, in the order they occur.
ACTIVITY_PHASES = [("start", 0), ("pause", 1), ("resume", 2), ("end", 3)]


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events counted per phase through a literal lookup table, matched by exact text.

    Events are counted per activity text first (partial aggregation), so
    the literal table meets one row per distinct text.
    """
    phases = spark.createDataFrame(ACTIVITY_PHASES, "activity_type string, phase int")
    counts = machine_events(spark, data_dir).groupBy("activity_type").agg(F.count(F.lit(1)).alias("events"))
    return F.broadcast(phases).join(counts, "activity_type", "inner").select("activity_type", "phase", "events")


INLINE_TABLE_SQL = """
SELECT p.activity_type, p.phase, count(*) AS events
FROM (VALUES ('start', 0), ('pause', 1), ('resume', 2), ('end', 3)) p(activity_type, phase)
JOIN machine_events e ON e.activity_type = p.activity_type
GROUP BY p.activity_type, p.phase
"""


def json_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as JSON lines, read back under its declared schema."""
    return json_round_trip(spark, machine_events(spark, data_dir), scratch_path(spark, "events-json"))


JSON_IO_SQL = "SELECT * FROM machine_events"


def partitioned_write_end_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log written as one folder per activity text; only the 'end' folder read back."""
    events = machine_events(spark, data_dir)
    path = scratch_path(spark, "events-by-activity")
    partitioned_write(events, path, ["activity_type"])
    return read_partition(spark, path, "activity_type", "end", events)


PARTITIONED_WRITE_SQL = "SELECT * FROM machine_events WHERE activity_type = 'end'"

# Number of parallel range reads of the database table.
JDBC_READ_PARTS = 4


def jdbc_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue through an embedded Derby table, read back in four id ranges.

    The in-memory Derby database lives in the driver's JVM, so only this
    process (and, in local mode, its executor threads) can reach it; on a
    cluster, pass a server URL to ``jdbc_round_trip`` instead.
    """
    name = f"kestrel_{uuid.uuid4().hex[:12]}"
    url = f"jdbc:derby:memory:{name};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    back = jdbc_round_trip(spark, machines(spark, data_dir), url, "MACHINES", "machine_id", JDBC_READ_PARTS, props)
    return back.select(
        F.col("machine_id").cast("bigint"),
        F.col("site").cast("string"),
        F.col("model").cast("string"),
        F.col("installed_on").cast("date"),
    )


JDBC_IO_SQL = "SELECT machine_id, site, model, installed_on FROM machines"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (machine_id, activity_type) pair of the log once, NULL equal to NULL.

    ``distinct`` aggregates map-side first, so a machine with a large share
    of the events sends only its few distinct pairs through the shuffle.
    """
    return machine_events(spark, data_dir).select("machine_id", "activity_type").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT machine_id, activity_type FROM machine_events"
