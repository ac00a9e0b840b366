"""Jobs over the city census table: rankings, groupings, layouts and round trips.

Every job takes the Spark session and the folder that holds the tables,
and returns a DataFrame. ``*_SQL`` constants state the same results in SQL
over views named like the tables; the tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import normalized_key
from kestrel.operators.windows import top_n_per_group
from kestrel.session import read_table, scratch_path
from kestrel.sources.files import compact, text_round_trip


def city_rank_order():
    """Order inside a country: most populous first, then city name; NULLs last."""
    return [F.col("population").desc_nulls_last(), F.col("city").asc_nulls_last()]


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most populous cities of each country, countries compared as stored."""
    return top_n_per_group(cities(spark, data_dir), ["country"], city_rank_order(), n=2).select(
        "city", "country", "population"
    )


TOP_CITIES_PER_COUNTRY_SQL = """
SELECT city, country, population FROM (
  SELECT city, country, population,
         row_number() OVER (PARTITION BY country
                            ORDER BY population DESC NULLS LAST, city ASC NULLS LAST) AS rn
  FROM cities) WHERE rn <= 2
"""


def with_country_key(df: DataFrame) -> DataFrame:
    return df.withColumn("country_key", normalized_key("country"))


def top_cities_per_normalized_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most populous cities per country, spelling variants of a name merged."""
    keyed = with_country_key(cities(spark, data_dir))
    return top_n_per_group(keyed, ["country_key"], city_rank_order(), n=2).select(
        "country_key", "city", "population"
    )


TOP_CITIES_PER_NORMALIZED_COUNTRY_SQL = """
SELECT country_key, city, population FROM (
  SELECT lower(trim(nfc_normalize(country))) AS country_key, city, population,
         row_number() OVER (PARTITION BY lower(trim(nfc_normalize(country)))
                            ORDER BY population DESC NULLS LAST, city ASC NULLS LAST) AS rn
  FROM cities) WHERE rn <= 2
"""


def country_population_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """City rows and total population per country, spelling variants merged."""
    keyed = with_country_key(cities(spark, data_dir))
    return keyed.groupBy("country_key").agg(
        F.count(F.lit(1)).alias("city_rows"),
        F.sum("population").cast("bigint").alias("population_sum"),
    )


COUNTRY_POPULATION_NORMALIZED_SQL = """
SELECT lower(trim(nfc_normalize(country))) AS country_key, count(*) AS city_rows,
       CAST(sum(population) AS BIGINT) AS population_sum
FROM cities GROUP BY 1
"""


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All city names of each country in one sorted list.

    ``collect_list`` merges partial lists built on the map side; the final
    list of a large country is still one value in one task, which is what
    the result is.
    """
    return cities(spark, data_dir).groupBy("country").agg(
        F.array_sort(F.collect_list("city")).alias("cities")
    )


GROUP_BY_KEY_SQL = """
SELECT country,
       coalesce(list_sort(list(city) FILTER (WHERE city IS NOT NULL)), []::VARCHAR[]) AS cities
FROM cities GROUP BY country
"""


def combine_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: city rows, total and mean population, in one partial-aggregating pass."""
    return cities(spark, data_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("city_rows"),
        F.sum("population").cast("bigint").alias("population_sum"),
        F.avg("population").alias("population_mean"),
    )


COMBINE_BY_KEY_SQL = """
SELECT country, count(*) AS city_rows, CAST(sum(population) AS BIGINT) AS population_sum,
       avg(population) AS population_mean
FROM cities GROUP BY country
"""

# Population values that the not-in filter excludes.
EXCLUDED_POPULATIONS = (0, 1000, 2000)


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose population is known and not one of the excluded values."""
    return cities(spark, data_dir).filter(~F.col("population").isin(*EXCLUDED_POPULATIONS))


FILTER_NOT_IN_SQL = """
SELECT city, country, population FROM cities WHERE population NOT IN (0, 1000, 2000)
"""


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city name cut at hyphens and spaces, one row per non-empty piece."""
    pieces = F.filter(F.split(F.col("city"), "[- ]", -1), lambda p: p != "")
    return cities(spark, data_dir).select("city", F.posexplode(pieces).alias("pos", "piece"))


FLAT_MAP_SQL = """
SELECT city, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS pos, unnest(pieces) AS piece
FROM (SELECT city, list_filter(string_split_regex(city, '[- ]'), lambda p: p <> '') AS pieces
      FROM cities WHERE city IS NOT NULL)
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """City renamed to city_name, country kept, population dropped."""
    return (
        cities(spark, data_dir)
        .withColumnRenamed("city", "city_name")
        .drop("population")
        .select("city_name", "country")
    )


PROJECT_COLUMNS_SQL = "SELECT city AS city_name, country FROM cities"


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table sorted by country, then population descending, then city.

    A global sort: Spark range-partitions on the sort key from a sample and
    sorts each range, so no task holds more than its range.
    """
    return cities(spark, data_dir).orderBy(
        F.col("country").asc_nulls_first(),
        F.col("population").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
    )


SORT_BY_KEY_SQL = """
SELECT city, country, population FROM cities
ORDER BY country ASC NULLS FIRST, population DESC NULLS LAST, city ASC NULLS LAST
"""


def text_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL city names written as lines of text and read back."""
    names = cities(spark, data_dir).filter(F.col("city").isNotNull()).select("city")
    return text_round_trip(spark, names, scratch_path(spark, "cities-text"))


TEXT_IO_SQL = "SELECT city AS value FROM cities WHERE city IS NOT NULL"

# Upper bound on data files of the compacted city table.
COMPACT_MAX_FILES = 4


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city table rewritten into at most four files by merging partitions."""
    path = scratch_path(spark, "cities-compact")
    compact(cities(spark, data_dir), path, COMPACT_MAX_FILES)
    return spark.read.parquet(path)


COMPACT_FILES_SQL = "SELECT city, country, population FROM cities"
