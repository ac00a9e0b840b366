"""Split raw rows into typed, usable rows and a quarantine with reasons.

Both outcomes are written in one pass over the input, as the two partitions
``outcome=valid`` and ``outcome=quarantine`` of one folder, so a large input
is read once however many outcomes it has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import ISO_DAY_REGEX, exact_iso_date
from kestrel.functions.numbers import parse_decimal

VALID = "valid"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Split:
    valid: DataFrame
    quarantine: DataFrame
    path: str


def classify_sales(df: DataFrame) -> DataFrame:
    """Add ``sale_date`` (DATE or NULL) and ``reason`` (NULL when valid)."""
    sd = F.col("sales_date")
    day = exact_iso_date(sd)
    reason = (
        F.when(sd.isNull(), F.lit("missing sales_date"))
        .when(~sd.rlike(ISO_DAY_REGEX), F.lit("sales_date not written as yyyy-MM-dd"))
        .when(day.isNull(), F.lit("sales_date is not a calendar date"))
    )
    return df.withColumn("sale_date", day).withColumn("reason", reason)


def classify_machine_events(df: DataFrame) -> DataFrame:
    """Add ``event_seconds`` (DOUBLE or NULL) and ``reason`` (NULL when usable)."""
    secs = parse_decimal(F.col("event_time"))
    reason = (
        F.when(F.col("machine_id").isNull(), F.lit("missing machine_id"))
        .when(F.col("process_id").isNull(), F.lit("missing process_id"))
        .when(F.col("event_time").isNull(), F.lit("missing event_time"))
        .when(secs.isNull(), F.lit("event_time is not a finite decimal number"))
    )
    return df.withColumn("event_seconds", secs).withColumn("reason", reason)


def usable_machine_events(df: DataFrame) -> DataFrame:
    """Usable machine events with a numeric ``event_seconds``, not written anywhere."""
    c = classify_machine_events(df)
    return c.filter(F.col("reason").isNull()).select(
        "machine_id", "process_id", "activity_type", "event_seconds", "received_at"
    )


def valid_sales(df: DataFrame) -> DataFrame:
    """Sales rows with a valid day, typed as ``sale_date``, not written anywhere."""
    c = classify_sales(df)
    return c.filter(F.col("reason").isNull()).select(
        "id", "product_id", "sale_date", "quantity", "price", "loaded_at"
    )


def write_split(
    spark: SparkSession,
    classified: DataFrame,
    path: str,
    valid_cols: list[str],
    original_cols: list[str],
) -> Split:
    """Write classified rows once, partitioned by outcome, and open both sides."""
    out = classified.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))
    )
    extra = [c for c in valid_cols if c not in original_cols]
    rows = out.select(*original_cols, *extra, "reason", "outcome")
    rows.write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)  # an empty table leaves no file to take it from
    valid = stored.filter(F.col("outcome") == VALID).select(*valid_cols)
    quarantine = stored.filter(F.col("outcome") == QUARANTINE).select(*original_cols, "reason")
    return Split(valid, quarantine, path)


def split_sales(spark: SparkSession, sales: DataFrame, path: str) -> Split:
    """Valid sales (with ``sale_date``) and quarantined ones, written under ``path``."""
    return write_split(
        spark,
        classify_sales(sales),
        path,
        ["id", "product_id", "sale_date", "quantity", "price", "loaded_at"],
        sales.columns,
    )


def split_machine_events(spark: SparkSession, events: DataFrame, path: str) -> Split:
    """Usable machine events (with ``event_seconds``) and quarantined ones, under ``path``."""
    return write_split(
        spark,
        classify_machine_events(events),
        path,
        ["machine_id", "process_id", "activity_type", "event_seconds", "received_at"],
        events.columns,
    )
