"""Ingestion jobs: delimited exports read back under declared schemas into Parquet.

Each job takes the folder of delimited files it should ingest and a folder
for the Parquet table it writes, and returns that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.numbers import text_difference
from kestrel.session import read_table
from kestrel.sources.files import csv_to_parquet, read_headerless

# Declared schema of the city export, all fields nullable.
CITY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("population", T.IntegerType()),
    ]
)

# Declared schema of the sales export, all fields nullable.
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


# Declared schema of the document export, all fields nullable.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def ingest_documents(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Comma CSV of texts with line breaks, one large file read by many tasks, stored as Parquet."""
    return csv_to_parquet(spark, csv_path, out_path, DOCUMENT_SCHEMA, ",")


def ingest_cities(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Semicolon CSV with a header, read under the declared city schema, stored as Parquet."""
    return csv_to_parquet(spark, csv_path, out_path, CITY_SCHEMA, ";")


def ingest_machine_events(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Semicolon CSV with a header, every column read as text named from the header."""
    return csv_to_parquet(spark, csv_path, out_path, None, ";")


def ingest_sales(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Comma CSV with quoted header names and dates, read under the declared sales schema."""
    return csv_to_parquet(spark, csv_path, out_path, SALES_SCHEMA, ",")


def headerless_distinct_rows(spark: SparkSession, path: str) -> DataFrame:
    """Distinct well-formed rows of a headerless semicolon file, as untyped text columns."""
    return read_headerless(spark, path, ";", 3).distinct()


def field_differences(lines: DataFrame) -> DataFrame:
    """The third field less the first of every line with exactly three fields, fields being untyped text.

    A field that is not a number gives a NULL difference; the row stays.
    """
    fields = F.split(F.regexp_replace("line", r"\r$", ""), ";", -1)
    parts = lines.select(fields.alias("f")).where(F.size("f") == 3).select(F.col("f")[0].alias("_c0"), F.col("f")[2].alias("_c2"))
    return parts.withColumn("difference", text_difference("_c2", "_c0"))


def delimited_field_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``field_differences`` of the stored delimited lines."""
    return field_differences(read_table(spark, data_dir, "delimited_lines"))


FIELD_DIFFERENCES_SQL = r"""
SELECT f[1] AS _c0, f[3] AS _c2,
       CASE WHEN regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             AND regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(f[3]) AS DOUBLE) - CAST(trim(f[1]) AS DOUBLE) END AS difference
FROM (SELECT string_split(regexp_replace(line, '\r$', ''), ';') AS f FROM delimited_lines) WHERE len(f) = 3
"""
