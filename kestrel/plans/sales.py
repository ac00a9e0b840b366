"""Jobs over point-of-sale lines and the product catalogue.

Sale lines arrive unvalidated: dates in several layouts, repeated loads and
later corrections of the same id. Jobs either work on the lines as loaded
or on their current, date-valid version (``current_valid_sales``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import exact_iso_timestamp, parse_date
from kestrel.functions.numbers import round_half_up
from kestrel.operators.relational import anti_join_by_key, reduced_join, subtract_keeping_duplicates
from kestrel.operators.validation import split_sales, valid_sales
from kestrel.operators.versions import latest_sales
from kestrel.operators.windows import global_row_index as index_rows
from kestrel.operators.windows import group_row_number, moving_average, rolling_mean, top_n_per_group
from kestrel.session import ensure_checkpoint_dir, read_table, scratch_path, write_once
from kestrel.sources.files import bucketed_save, parquet_round_trip, sequence_file_round_trip


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def amount(quantity: str = "quantity", price: str = "price"):
    """Quantity times price computed in double (a float product would lose cents)."""
    return F.col(quantity).cast("double") * F.col(price).cast("double")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM product_sales"


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price per product over every line as loaded."""
    return sales(spark, data_dir).groupBy("product_id").agg(
        F.avg(F.col("price").cast("double")).alias("avg_price")
    )


GROUP_AVG_SQL = """
SELECT product_id, avg(CAST(price AS DOUBLE)) AS avg_price FROM product_sales GROUP BY product_id
"""


def reduce_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: total units, lowest and highest price; all associative, reduced map-side."""
    return sales(spark, data_dir).groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


REDUCE_BY_KEY_SQL = """
SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       min(price) AS min_price, max(price) AS max_price
FROM product_sales GROUP BY product_id
"""


def global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of totals; the identities give 0 units and a NULL price on empty input."""
    return sales(spark, data_dir).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.max("price").alias("max_price"),
    )


GLOBAL_AGGREGATE_SQL = """
SELECT count(*) AS row_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       max(price) AS max_price FROM product_sales
"""


def row_number_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's lines numbered from 1 by descending price (NULL last), then id, load time."""
    ranked = group_row_number(
        sales(spark, data_dir).select("id", "product_id", "price", "loaded_at"),
        ["product_id"],
        [F.col("price").desc_nulls_last(), F.col("id").asc(), F.col("loaded_at").asc()],
        name="rn",
    )
    return ranked.select("id", "product_id", "price", "loaded_at", "rn")


ROW_NUMBER_RANKED_SQL = """
SELECT id, product_id, price, loaded_at,
       row_number() OVER (PARTITION BY product_id
                          ORDER BY price DESC NULLS LAST, id, loaded_at) AS rn
FROM product_sales
"""

# ROWS frames of the quantity averages: two rows back to the current one,
# and the empty frame from two rows ahead back to the current row.
BACK_FRAME = (-2, 0)
AS_WRITTEN_FRAME = (2, 0)


def window_avg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity per product over two ROWS frames, side by side."""
    order = [F.col("id").asc(), F.col("loaded_at").asc(), F.col("quantity").asc_nulls_first()]
    base = sales(spark, data_dir).select("id", "product_id", "loaded_at", "quantity")
    back = rolling_mean(base, ["product_id"], order, "quantity", "avg_back", frame=BACK_FRAME)
    both = rolling_mean(back, ["product_id"], order, "quantity", "avg_as_written", frame=AS_WRITTEN_FRAME)
    return both.select("id", "product_id", "loaded_at", "quantity", "avg_back", "avg_as_written")


WINDOW_AVG_ROWS_SQL = """
SELECT id, product_id, loaded_at, quantity,
       avg(quantity) OVER (PARTITION BY product_id ORDER BY id, loaded_at, quantity NULLS FIRST
                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_back,
       CAST(NULL AS DOUBLE) AS avg_as_written
FROM product_sales
"""


def global_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line numbered 1..N in load order, without a single-partition step."""
    order = ["loaded_at", "id", "sales_date", "quantity", "price"]
    return index_rows(sales(spark, data_dir).select(*order), order, name="row_index").select(
        "row_index", "id", "loaded_at"
    )


GLOBAL_ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY loaded_at NULLS FIRST, id NULLS FIRST, sales_date NULLS FIRST,
                          quantity NULLS FIRST, price NULLS FIRST) AS row_index, id, loaded_at
FROM product_sales
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of exactly two units priced above 0 and below 5; pushed into the Parquet scan."""
    return (
        sales(spark, data_dir)
        .filter((F.col("quantity") == 2) & (F.col("price") > 0) & (F.col("price") < 5.0))
        .select("id", "product_id", "quantity", "price")
    )


FILTER_COMPARE_SQL = """
SELECT id, product_id, quantity, price FROM product_sales
WHERE quantity = 2 AND price > 0 AND price < 5.0
"""


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line mapped to its product key and its price in whole cents."""
    cents = round_half_up(F.col("price").cast("double") * 100).cast("bigint")
    return sales(spark, data_dir).select("product_id", cents.alias("price_cents"))


MAP_ROWS_SQL = """
SELECT product_id, CAST(round(CAST(price AS DOUBLE) * 100) AS BIGINT) AS price_cents
FROM product_sales
"""


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product name and category attached to every line that has a catalogue entry.

    Spark broadcasts the catalogue when its estimated size is under the
    session's broadcast threshold, and shuffles both sides otherwise.
    """
    return sales(spark, data_dir).join(products(spark, data_dir), "product_id", "inner").select(
        "id", "product_id", "product_name", "category", "quantity", "price"
    )


INNER_JOIN_SQL = """
SELECT s.id, s.product_id, p.product_name, p.category, s.quantity, s.price
FROM product_sales s JOIN products p ON s.product_id = p.product_id
"""


def is_return():
    return F.col("quantity") < 0


def reduced_join_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries of products with at least one return, each once."""
    return reduced_join(products(spark, data_dir), sales(spark, data_dir), ["product_id"], is_return())


REDUCED_JOIN_SQL = """
SELECT product_id, product_name, category, list_price FROM products
WHERE product_id IN (SELECT product_id FROM product_sales WHERE quantity < 0)
"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products that never appear in the sales table."""
    return anti_join_by_key(products(spark, data_dir), sales(spark, data_dir), ["product_id"])


ANTI_JOIN_BY_KEY_SQL = """
SELECT product_id, product_name, category, list_price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_sales s WHERE s.product_id = p.product_id)
"""


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty dearest lines: a bounded top-k kept per partition before one merge."""
    return (
        sales(spark, data_dir)
        .filter(F.col("price").isNotNull())
        .orderBy(F.col("price").desc(), F.col("id").asc(), F.col("loaded_at").asc())
        .limit(20)
        .select("id", "product_id", "price", "loaded_at")
    )


LIMIT_ROWS_SQL = """
SELECT id, product_id, price, loaded_at FROM product_sales WHERE price IS NOT NULL
ORDER BY price DESC, id, loaded_at LIMIT 20
"""


def returned_keys(df: DataFrame) -> DataFrame:
    return df.filter(is_return()).select("product_id")


def unpriced_keys(df: DataFrame) -> DataFrame:
    return df.filter(F.col("price").isNull()).select("product_id")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sales(spark, data_dir)
    return returned_keys(s).unionByName(unpriced_keys(s))


UNION_ALL_SQL = """
SELECT product_id FROM product_sales WHERE quantity < 0
UNION ALL SELECT product_id FROM product_sales WHERE price IS NULL
"""


def intersect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sales(spark, data_dir)
    return returned_keys(s).intersect(unpriced_keys(s))


INTERSECT_ROWS_SQL = """
SELECT product_id FROM product_sales WHERE quantity < 0
INTERSECT SELECT product_id FROM product_sales WHERE price IS NULL
"""


def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines' keys minus keys with an unpriced line, left duplicates kept."""
    s = sales(spark, data_dir)
    return subtract_keeping_duplicates(returned_keys(s), unpriced_keys(s))


SUBTRACT_ROWS_SQL = """
SELECT a.product_id FROM product_sales a WHERE a.quantity < 0
AND NOT EXISTS (SELECT 1 FROM product_sales b WHERE b.price IS NULL AND b.product_id = a.product_id)
"""


def round_half_up_eighths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity divided by eight, rounded to two decimals with halves away from zero."""
    q8 = round_half_up(F.col("quantity").cast("double") / 8, 2)
    return sales(spark, data_dir).select("id", "quantity", q8.alias("q8"))


ROUND_HALF_UP_SQL = """
SELECT id, quantity, round(CAST(quantity AS DOUBLE) / 8, 2) AS q8 FROM product_sales
"""

# Constant label that marks every derived line's origin.
SOURCE_LABEL = "pos"


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its amount in double and a constant source label."""
    return (
        sales(spark, data_dir)
        .withColumn("line_amount", amount())
        .withColumn("source", F.lit(SOURCE_LABEL))
    )


DERIVE_COLUMN_SQL = """
SELECT *, CAST(quantity AS DOUBLE) * CAST(price AS DOUBLE) AS line_amount, 'pos' AS source
FROM product_sales
"""


def validate_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines typed with ``sale_date``; the rest go to a quarantine beside them."""
    split = split_sales(spark, sales(spark, data_dir), scratch_path(spark, "sales-validated"))
    return split.valid


VALID_DAY_SQL = (
    "sales_date IS NOT NULL AND regexp_full_match(sales_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(sales_date, '%Y-%m-%d') IS NOT NULL"
)

VALIDATE_PRODUCT_SALES_SQL = f"""
SELECT id, product_id, CAST(try_strptime(sales_date, '%Y-%m-%d') AS DATE) AS sale_date,
       quantity, price, loaded_at
FROM product_sales WHERE {VALID_DAY_SQL}
"""


def latest_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every sale line, written as a table with one row per id."""
    path = scratch_path(spark, "sales-latest")
    latest_sales(sales(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


LATEST_SQL = """
SELECT id, product_id, sales_date, quantity, price, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST,
         quantity DESC NULLS LAST, price DESC NULLS LAST, sales_date DESC NULLS LAST,
         product_id DESC NULLS LAST) AS rn
  FROM product_sales) WHERE rn = 1
"""

LATEST_PRODUCT_SALES_SQL = LATEST_SQL


def current_valid_sales(df: DataFrame) -> DataFrame:
    """Current version of each line, kept when its day is valid, with ``sale_date``."""
    return valid_sales(latest_sales(df))


CURRENT_VALID_SQL = f"""
SELECT id, product_id, CAST(try_strptime(sales_date, '%Y-%m-%d') AS DATE) AS sale_date,
       quantity, price, loaded_at
FROM ({LATEST_SQL}) WHERE {VALID_DAY_SQL}
"""


def daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product and day over current, date-valid lines."""
    cur = current_valid_sales(sales(spark, data_dir))
    return cur.groupBy("product_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(amount()), F.lit(0.0)).alias("revenue"),
    )


DAILY_PRODUCT_REVENUE_SQL = f"""
SELECT product_id, sale_date, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(CAST(quantity AS DOUBLE) * CAST(price AS DOUBLE)), 0.0) AS revenue
FROM ({CURRENT_VALID_SQL}) GROUP BY product_id, sale_date
"""


def clean_price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sale moving average of price per product over current, date-valid lines."""
    # Written once: the average reads its input more than once, and finding the current lines is most of the work.
    cur = write_once(current_valid_sales(sales(spark, data_dir)).select("id", "product_id", "sale_date", "price"), "sales-dated")
    avg = rolling_mean(
        cur, ["product_id"], [F.col("sale_date").asc(), F.col("id").asc()], "price", "__avg", BACK_FRAME
    )
    return avg.select(
        "id", "product_id", "sale_date", "price", round_half_up(F.col("__avg"), 2).alias("moved_avg")
    )


CLEAN_PRICE_MOVING_AVERAGE_SQL = f"""
SELECT id, product_id, sale_date, price,
       round(avg(CAST(price AS DOUBLE)) OVER (PARTITION BY product_id ORDER BY sale_date, id
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS moved_avg
FROM ({CURRENT_VALID_SQL})
"""


def product_price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its parsed day and the rounded mean price of it and the two before."""
    df = sales(spark, data_dir).withColumn("timestampCol", exact_iso_timestamp("sales_date"))
    order = [F.col("timestampCol").asc_nulls_first(), F.col("id").asc(), F.col("loaded_at").asc()]
    avg = moving_average(df, ["product_id"], order, "price", "moved_avg", BACK_FRAME, scale=2)
    return avg.select(
        "id", "product_id", "sales_date", "quantity", "price", "loaded_at", "timestampCol", "moved_avg"
    )


# Rows tied on day, id and load time are further ordered by their other
# columns, as the job does, so that the statement has one answer.
PRODUCT_PRICE_MOVING_AVERAGE_SQL = f"""
SELECT id, product_id, sales_date, quantity, price, loaded_at,
       CASE WHEN {VALID_DAY_SQL} THEN CAST(try_strptime(sales_date, '%Y-%m-%d') AS TIMESTAMP) END
         AS timestampCol,
       round(avg(CAST(price AS DOUBLE)) OVER (PARTITION BY product_id
             ORDER BY CASE WHEN {VALID_DAY_SQL} THEN try_strptime(sales_date, '%Y-%m-%d') END
                      NULLS FIRST, id, loaded_at,
                      sales_date NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS moved_avg
FROM product_sales
"""

# How many products per category the revenue report keeps.
TOP_PRODUCTS = 3
# Relative difference up to which two revenues count as equal.
REVENUE_TIE = 1e-9


def top_products_by_revenue_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue products of each category over current, date-valid lines.

    Revenue is reduced per product first, so the ranking sees one row per
    product of the catalogue. Revenues that differ by no more than rounding
    (1e-9 of their size) are tied and rank by product id.
    """
    cur = current_valid_sales(sales(spark, data_dir))
    revenue = (
        cur.filter(F.col("quantity").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(amount()).alias("revenue"))
    )
    named = revenue.join(products(spark, data_dir).select("product_id", "product_name", "category"), "product_id")
    falling = Window.partitionBy("category").orderBy(F.col("revenue").desc(), "product_id")
    above = F.lag("revenue").over(falling)
    lower = above - F.col("revenue") > F.greatest(F.abs(above), F.abs("revenue")) * REVENUE_TIE
    tied = named.withColumn("lower", lower.cast("int")).withColumn("level", F.coalesce(F.sum("lower").over(falling), F.lit(0)))
    ranked = top_n_per_group(
        tied,
        ["category"],
        [F.col("level").asc(), F.col("product_id").asc()],
        n=TOP_PRODUCTS,
        rank_col="rank_in_category",
    )
    return ranked.select("category", "rank_in_category", "product_id", "product_name", "revenue")


TOP_PRODUCTS_BY_REVENUE_PER_CATEGORY_SQL = f"""
SELECT category, rank_in_category, product_id, product_name, revenue FROM (
  SELECT p.category, r.product_id, p.product_name, r.revenue,
         CAST(row_number() OVER (PARTITION BY p.category ORDER BY r.revenue DESC, r.product_id)
              AS BIGINT) AS rank_in_category
  FROM (SELECT product_id, sum(CAST(quantity AS DOUBLE) * CAST(price AS DOUBLE)) AS revenue
        FROM ({CURRENT_VALID_SQL}) WHERE quantity IS NOT NULL AND price IS NOT NULL
        GROUP BY product_id) r
  JOIN products p ON p.product_id = r.product_id)
WHERE rank_in_category <= 3
"""

# Relative standard deviation asked of the distinct-count sketch; the
# result must stay within 5% of the exact count.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products sold per valid day, from mergeable HyperLogLog++ sketches."""
    return (
        valid_sales(sales(spark, data_dir))
        .groupBy("sale_date")
        .agg(F.approx_count_distinct("product_id", rsd=DISTINCT_RSD).cast("bigint").alias("products"))
    )


def approx_price_median_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per product, with the exact count of priced lines."""
    return (
        sales(spark, data_dir)
        .filter(F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("priced_lines"),
            F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).alias("median_price"),
        )
    )


def checkpoint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product, computed from a checkpointed copy of the sales table.

    ``checkpoint`` writes the table to the session's checkpoint folder on
    shared storage and cuts the lineage, so a lost executor recomputes from
    the saved copy, not from the source.
    """
    ensure_checkpoint_dir(spark)
    saved = sales(spark, data_dir).checkpoint(eager=True)
    return saved.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))


CHECKPOINT_TABLE_SQL = "SELECT product_id, count(*) AS lines FROM product_sales GROUP BY product_id"


def parquet_io(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_round_trip(spark, sales(spark, data_dir), scratch_path(spark, "sales-parquet"))


PARQUET_IO_SQL = "SELECT * FROM product_sales"

# Bucket count shared by both bucketed tables; equal counts let the join
# read bucket i of one table against bucket i of the other.
SALES_BUCKETS = 16


def bucketed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and catalogue saved bucketed by product_id, then joined without a shuffle."""
    root = scratch_path(spark, "bucketed")
    tag = uuid.uuid4().hex[:12]
    sales_table, products_table = f"kestrel_sales_{tag}", f"kestrel_products_{tag}"
    bucketed_save(sales(spark, data_dir), sales_table, "product_id", SALES_BUCKETS, f"{root}/sales")
    bucketed_save(products(spark, data_dir), products_table, "product_id", SALES_BUCKETS, f"{root}/products")
    per_product = (
        spark.table(sales_table)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        )
    )
    catalogue = spark.table(products_table).select("product_id", "product_name")
    return per_product.join(catalogue, "product_id", "inner").select(
        "product_id", "product_name", "lines", "units"
    )


BUCKETED_WRITE_SQL = """
SELECT s.product_id, p.product_name, count(*) AS lines,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units
FROM product_sales s JOIN products p ON s.product_id = p.product_id GROUP BY s.product_id, p.product_name
"""


def sequence_file_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's (product_id, product_name) pairs through a Hadoop sequence file."""
    return sequence_file_round_trip(
        spark, products(spark, data_dir), "product_id", "product_name", scratch_path(spark, "products-seq")
    )


SEQUENCE_FILE_IO_SQL = "SELECT product_id, product_name FROM products"


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's day text read with the exact ``yyyy-MM-dd`` layout as a timestamp, NULL otherwise.

    ``try_to_timestamp`` returns NULL for text it cannot read instead of
    failing, whatever the ANSI setting; the layout check rejects
    surrounding spaces and single-digit fields.
    """
    return sales(spark, data_dir).select(
        "id", "sales_date", exact_iso_timestamp("sales_date").alias("sale_ts"),
        parse_date("sales_date", "dd.MM.yyyy").alias("sale_ts_dotted"),
    )


PARSE_SALE_DATES_SQL = f"""
SELECT id, sales_date,
       CASE WHEN {VALID_DAY_SQL} THEN CAST(try_strptime(sales_date, '%Y-%m-%d') AS TIMESTAMP) END AS sale_ts,
       CAST(try_strptime(sales_date, '%d.%m.%Y') AS TIMESTAMP) AS sale_ts_dotted
FROM product_sales
"""
