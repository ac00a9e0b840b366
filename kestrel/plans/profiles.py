"""A look at raw tables before use: what is missing, what repeats and how often."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import read_table

RAW_TABLES = {
    "cities": ["city", "country", "population"],
    "machine_events": ["machine_id", "process_id", "activity_type", "event_time", "received_at"],
    "product_sales": ["id", "product_id", "sales_date", "quantity", "price", "loaded_at"],
    "products": ["product_id", "product_name", "category", "list_price"],
    "machines": ["machine_id", "site", "model", "installed_on"],
    "points": ["point_id", "x", "y", "z"],
    "delimited_lines": ["line"],
}


def profile_column(df: DataFrame, column: str) -> DataFrame:
    """One row on ``column``: its rows, NULLs, different other values and how often the commonest of these occurs.

    Values are counted in each task before they are shuffled, so a very common one costs little.
    """
    n, missing = F.col("count"), F.col("value").isNull()
    return df.groupBy(F.col(column).alias("value")).count().agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(missing, n)), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.max(F.when(~missing, n)), F.lit(0)).alias("top_count"),
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """``profile_column`` of every column of the raw tables."""
    found = []
    for name in RAW_TABLES:
        table = read_table(spark, data_dir, name)
        found += [profile_column(table, c).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*") for c in table.columns]
    return reduce(DataFrame.unionByName, found)


PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS null_count, count(v) AS distinct_count,
       CAST(coalesce(max(n) FILTER (v IS NOT NULL), 0) AS BIGINT) AS top_count
FROM (SELECT {c} AS v, count(*) AS n FROM {table} GROUP BY 1)"""
    for table, columns in RAW_TABLES.items()
    for c in columns
)
