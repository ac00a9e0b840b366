"""Jobs that keep sale lines over time: loading, corrections, history, recovery and price checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import trim_space
from kestrel.operators.merge import BatchTable, append_batches
from kestrel.operators.validation import classify_sales, valid_sales, write_split
from kestrel.operators.versions import latest_by_key, latest_sales
from kestrel.operators.windows import null_safe_join, rolling_mean
from kestrel.plans.ingest import SALES_SCHEMA
from kestrel.plans.sales import LATEST_SQL, VALID_DAY_SQL, sales
from kestrel.session import scratch_path, write_once
from kestrel.sources.files import sorted_parts


def merge_sales_batches(
    spark: SparkSession,
    initial: DataFrame,
    batches: Sequence[str],
    rows_of: Callable[[str], DataFrame],
    state_dir: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge ``batches`` of sale lines by id into the latest lines of ``initial`` and write the resulting table.

    The batches taken in are kept under ``state_dir``. A run that stopped, also
    by ``stop_after`` batches, continues there when it is called again.
    """
    table = BatchTable(state_dir, initial.schema)
    rows = append_batches(spark, table, latest_sales(initial), batches, rows_of, stop_after)
    return write_once(latest_sales(rows), "sales-current")


def keep_sales_table(spark: SparkSession, batches: Sequence[str], rows_of: Callable[[str], DataFrame], root: str, pack_every: int = 12) -> DataFrame:
    """Append each batch of sale lines to the table under ``root`` and keep its files large; returns the table.

    Small files are packed after every ``pack_every`` batches and at the end. A
    run that stopped at any point goes on where it was when it is called again.
    """
    table = BatchTable(root, SALES_SCHEMA)
    for i, batch in enumerate(batches, 1):
        if not table.holds(spark, batch):
            table.append(batch, rows_of(batch))
        if i % pack_every == 0:
            table.pack(spark)
    table.pack(spark)
    return table.read(spark).drop("batch")


def load_report(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sort raw sale lines into a mart, a quarantine and what needs no keeping, and account for all of them.

    Returns the mart (the latest version of each line, if its day is valid;
    stored by month of sale), the quarantine (latest versions with an invalid
    day and the reason) and the report: per load day (UTC) the rows loaded, and
    how many of them were ``repeated`` copies, ``superseded`` by a later
    version, ``invalid`` or ``kept``.
    """
    columns = lines.columns
    distinct = lines.groupBy(*columns).agg(F.count("*").alias("copies"))
    latest = latest_sales(lines).withColumn("latest", F.lit(True))
    # Joined on all columns, so that an id with very many versions is spread over tasks.
    judged = classify_sales(null_safe_join(distinct, latest, columns, "left")).withColumn(
        "outcome",
        F.when(F.col("latest").isNull(), "superseded").when(F.col("reason").isNotNull(), "invalid").otherwise("kept"),
    )
    judged = write_once(judged.drop("latest"), "sales-judged")
    spark = lines.sparkSession
    mart_path = scratch_path(spark, "sales-mart")
    kept = judged.where("outcome = 'kept'").select(*columns, "sale_date", F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
    # Ranges of days give every month as many tasks as its rows need, and every task few months.
    kept.repartitionByRange("sale_date", "id").write.partitionBy("sale_month").parquet(mart_path)
    mart = spark.read.schema(kept.schema).parquet(mart_path)
    quarantine = write_once(judged.where("outcome = 'invalid'").select(*columns, "reason"), "sales-mart-quarantine")
    load_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")).alias("load_day")
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in ("superseded", "invalid", "kept")]
    report = judged.groupBy(load_day).agg(F.sum("copies").alias("loaded"), F.sum(F.col("copies") - 1).alias("repeated"), *counts)
    return mart, quarantine, report


def load_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sales into a mart by month of sale and report per load day what became of every row."""
    return load_report(sales(spark, data_dir))[2]


LOAD_SALES_MART_SQL = f"""
WITH d AS (SELECT id, product_id, sales_date, quantity, price, loaded_at, count(*) AS copies FROM product_sales GROUP BY ALL),
j AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, quantity DESC NULLS LAST,
             price DESC NULLS LAST, sales_date DESC NULLS LAST, product_id DESC NULLS LAST) = 1 AS latest,
             coalesce({VALID_DAY_SQL}, false) AS valid FROM d)
SELECT CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_day, CAST(sum(copies) AS BIGINT) AS loaded,
       CAST(sum(copies - 1) AS BIGINT) AS repeated, count(*) FILTER (NOT latest) AS superseded,
       count(*) FILTER (latest AND NOT valid) AS invalid, count(*) FILTER (latest AND valid) AS kept
FROM j GROUP BY 1
"""


def product_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each sale line with the time from which, and up to which, it was the current one.

    Versions loaded at the same instant count as one: the row that the current
    table would keep.
    """
    lines = sales(spark, data_dir)
    # One version per id and load time; the other columns are compared as for the latest version.
    keyed = lines.select(F.struct("id", "loaded_at").alias("version"), "quantity", "price", "sales_date", "product_id")
    versions = latest_by_key(keyed, "version", ("quantity", "price", "sales_date", "product_id"))
    following = F.lead("version.loaded_at").over(Window.partitionBy("version.id").orderBy("version.loaded_at"))
    history = versions.select(
        "version.id", "product_id", "sales_date", "quantity", "price",
        F.col("version.loaded_at").alias("valid_from"), following.alias("valid_to"),
    )
    return write_once(history, "sales-history")


PRODUCT_SALES_HISTORY_SQL = """
SELECT id, product_id, sales_date, quantity, price, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY id, loaded_at ORDER BY quantity DESC NULLS LAST, price DESC NULLS LAST,
             sales_date DESC NULLS LAST, product_id DESC NULLS LAST) AS nth FROM product_sales)
WHERE nth = 1
"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue of each month of sale as it was known at the end of each month (UTC) that loaded lines of it.

    Only lines with a valid day of sale count. A month whose lines were all
    replaced by lines of other months keeps its row, with no lines and revenue 0.
    """
    versions = classify_sales(product_sales_history(spark, data_dir)).where("reason IS NULL")
    month = lambda name: F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(name) / 86_400_000_000).cast("int")), "month")
    # A version is known from the month it came in until the month that replaced it. These sums are few, whatever the number of lines.
    known = versions.groupBy(F.trunc("sale_date", "month").alias("sale_month"), month("valid_from").alias("known_from"), month("valid_to").alias("known_to")).agg(
        F.count("*").alias("lines"), F.sum(F.col("quantity") * F.col("price").cast("double")).alias("revenue")
    )
    known = write_once(known.where("known_from IS NOT NULL"), "sales-known")
    reports = known.select("sale_month", F.col("known_from").alias("load_month")).distinct()
    # A version replaced within its first month was never known at a month's end.
    current = known.where("known_to IS NULL OR known_to > known_from")
    at_end = (F.col("known_from") <= F.col("load_month")) & (F.col("known_to").isNull() | (F.col("known_to") > F.col("load_month")))
    joined = reports.alias("r").join(current.alias("k"), (F.col("r.sale_month") == F.col("k.sale_month")) & at_end, "left")
    return joined.groupBy("r.sale_month", "load_month").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )


REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS (SELECT CAST(date_trunc('month', try_strptime(sales_date, '%Y-%m-%d')) AS DATE) AS sale_month, valid_from, valid_to,
                  quantity * CAST(price AS DOUBLE) AS revenue
           FROM ({PRODUCT_SALES_HISTORY_SQL}) WHERE {VALID_DAY_SQL}),
r AS (SELECT DISTINCT sale_month, CAST(date_trunc('month', valid_from) AS DATE) AS load_month FROM v WHERE valid_from IS NOT NULL)
SELECT r.sale_month, load_month, count(v.valid_from) AS lines, coalesce(sum(revenue), 0) AS revenue
FROM r LEFT JOIN v ON v.sale_month = r.sale_month AND valid_from < load_month + INTERVAL 1 MONTH
                  AND (valid_to IS NULL OR valid_to >= load_month + INTERVAL 1 MONTH)
GROUP BY ALL
"""

# Layouts of sale days that are read when lines are won back, each with the text it must match in full.
KNOWN_LAYOUTS = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
    "dd.MM.yyyy": r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z",
}


def day_in_known_layout(text: Column) -> Column:
    """The DATE that ``text`` names in one of the known layouts, white space around it ignored, else NULL."""
    day = trim_space(text)
    return F.coalesce(*(F.when(day.rlike(form), F.to_date(F.try_to_timestamp(day, F.lit(p)))) for p, form in KNOWN_LAYOUTS.items()))


def recover_quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sale lines whose day is real but written in another known layout; the rest stay in quarantine."""
    lines = sales(spark, data_dir)
    quarantined = classify_sales(lines).where("reason is not null").withColumn("sale_date", day_in_known_layout(F.col("sales_date")))
    judged = quarantined.withColumn("reason", F.when(F.col("sale_date").isNull(), F.col("reason")))
    wanted = ["id", "product_id", "sale_date", "quantity", "price", "loaded_at"]
    return write_split(spark, judged, scratch_path(spark, "sales-recovered"), wanted, lines.columns).valid


RECOVER_QUARANTINED_SALES_SQL = rf"""
SELECT id, product_id, sale_date, quantity, price, loaded_at FROM (
  SELECT *, CAST(coalesce(
    CASE WHEN regexp_full_match(t, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(t, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(t, '\d{{4}}/\d{{2}}/\d{{2}}') THEN try_strptime(t, '%Y/%m/%d') END,
    CASE WHEN regexp_full_match(t, '\d{{2}}\.\d{{2}}\.\d{{4}}') THEN try_strptime(t, '%d.%m.%Y') END) AS DATE) AS sale_date
  FROM (SELECT *, regexp_replace(sales_date, '^\s+|\s+$', '', 'g') AS t FROM product_sales WHERE NOT coalesce({VALID_DAY_SQL}, false)))
WHERE sale_date IS NOT NULL
"""

# A price this many times the product's median was probably entered in the wrong unit.
SLIP_FACTOR = 100


def price_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sale lines priced at least ``SLIP_FACTOR`` times the exact median of their product's prices above 0.

    The median is computed from counts per distinct price, so a product with
    very many lines is reduced before the shuffle.
    """
    current = latest_sales(sales(spark, data_dir)).where("price > 0 and not isnan(price)").select("id", "product_id", "price")
    priced = write_once(current, "sales-priced")
    median = F.expr("cast(percentile_disc(0.5) within group (order by price) as float)").alias("usual_price")
    factor = F.col("price").cast("double") / F.col("usual_price").cast("double")
    usual = priced.groupBy("product_id").agg(median)
    return priced.join(usual, "product_id").select("id", "product_id", "price", "usual_price", factor.alias("factor")).where(
        F.col("factor") >= SLIP_FACTOR
    )


PRICE_SLIPS_SQL = f"""
WITH p AS (SELECT id, product_id, price FROM ({LATEST_SQL}) WHERE price > 0 AND NOT isnan(price)),
u AS (SELECT product_id, price AS usual_price FROM (
        SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY price) AS place,
               count(*) OVER (PARTITION BY product_id) AS n FROM p) WHERE place = (n + 1) // 2)
SELECT id, product_id, price, usual_price, CAST(price AS DOUBLE) / CAST(usual_price AS DOUBLE) AS factor
FROM p JOIN u USING (product_id) WHERE CAST(price AS DOUBLE) / CAST(usual_price AS DOUBLE) >= {SLIP_FACTOR}
"""


EXPORT_PARTS = 32


def export_sorted_sales(lines: DataFrame, path: str, parts: int = EXPORT_PARTS) -> DataFrame:
    """Store ``lines`` sorted by product and id in equal parts under ``path``, and an index of the parts beside them.

    The index tells which products and ids each part holds, so a reader of few
    products opens few parts. Returns the index.
    """
    stored = sorted_parts(lines, ["product_id", "id"], parts, f"{path}/parts")
    place = F.struct("product_id", "id")
    index = stored.groupBy("part").agg(F.count("*").alias("lines"), F.min(place).alias("first"), F.max(place).alias("last"))
    named = [F.col(f"{edge}.{c}").alias(f"{edge}_{c}") for edge in ("first", "last") for c in ("product_id", "id")]
    index.select("part", "lines", *named).write.parquet(f"{path}/index")
    return lines.sparkSession.read.parquet(f"{path}/index")


def sorted_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sale lines in sorted parts; returns the index of the parts."""
    return export_sorted_sales(sales(spark, data_dir), scratch_path(spark, "sales-sorted"))


SORTED_SALES_EXPORT_SQL = f"""
WITH o AS (SELECT product_id, id, row_number() OVER (ORDER BY product_id, id) - 1 AS i, count(*) OVER () AS n FROM product_sales)
SELECT CAST({EXPORT_PARTS} * i // n AS INTEGER) AS part, count(*) AS lines,
       arg_min(product_id, i) AS first_product_id, arg_min(id, i) AS first_id,
       arg_max(product_id, i) AS last_product_id, arg_max(id, i) AS last_id
FROM o GROUP BY 1
"""

# Sale lines before and from each line on whose prices are compared.
LEVEL_LINES = 10


def price_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every line the mean price of the up to ten lines of its product before it and of the ten from it on.

    Lines are the current, date-valid ones with a price above 0, without price slips, by day of sale, then id.
    """
    current = valid_sales(latest_sales(sales(spark, data_dir))).where("price > 0 and not isnan(price)")
    slips = price_slips(spark, data_dir).select("id")
    lines = write_once(current.join(slips, "id", "left_anti").select("id", "product_id", "sale_date", "price"), "sales-levels")
    order = [F.col("sale_date").asc(), F.col("id").asc()]
    before = rolling_mean(lines, ["product_id"], order, "price", "mean_before", frame=(-LEVEL_LINES, -1))
    both = rolling_mean(before, ["product_id"], order, "price", "mean_from", frame=(0, LEVEL_LINES - 1))
    change = F.col("mean_from") / F.col("mean_before")
    return both.select("id", "product_id", "sale_date", "mean_before", "mean_from", change.alias("change"))


PRICE_LEVEL_CHANGES_SQL = f"""
WITH c AS (SELECT id, product_id, {VALID_DAY_SQL} AS valid, sales_date, price FROM ({LATEST_SQL}) WHERE price > 0 AND NOT isnan(price)),
l AS (SELECT id, product_id, CAST(sales_date AS DATE) AS sale_date, CAST(price AS DOUBLE) AS price FROM c
      WHERE valid AND id NOT IN (SELECT id FROM ({PRICE_SLIPS_SQL}))),
m AS (SELECT *, avg(price) OVER (PARTITION BY product_id ORDER BY sale_date, id ROWS BETWEEN {LEVEL_LINES} PRECEDING AND 1 PRECEDING) AS mean_before,
             avg(price) OVER (PARTITION BY product_id ORDER BY sale_date, id ROWS BETWEEN CURRENT ROW AND {LEVEL_LINES - 1} FOLLOWING) AS mean_from FROM l)
SELECT id, product_id, sale_date, mean_before, mean_from, mean_from / mean_before AS change FROM m
"""
