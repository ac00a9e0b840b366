"""Window operators: top-N per group, row numbers, running and rolling sums.

A plain ``Window.partitionBy(key)`` sends every row of one key to one task,
so a key that holds a third of the table stalls the job. The operators here
range-partition on the full sort order (group keys first, then the ordering)
instead. Each range segment is numbered or summed on its own, in parallel.
A group that crosses a segment boundary gets its count from the earlier
segments as a fix-up, joined from a table that has at most one row per
segment. Its size is therefore bounded by the partition count, whatever the
data. Top-N per group needs none of this: Spark already cuts each group to n
rows before the shuffle (``WindowGroupLimit``).

Range bounds come from a random sample that is drawn again whenever a plan
runs. So the segmented table, with its local results, is written once to
the session's shared checkpoint storage, and every fix-up is read from that
one copy. This also cuts the lineage, so a lost executor re-reads the
written table instead of recomputing the shuffle.

Only groups that are actually large pay for this. A small sample of the keys
finds them; groups above ``HOT_GROUP_ROWS`` take the
segmented path, and all others a plain window, where each group fits one
task and no sampling pass or write is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import scratch_path, shuffle_parts

SEG = "__k_seg"
LOCAL = "__k_local"
POS = "__k_pos"
CNT = "__k_cnt"
OFFSET = "__k_offset"
SUM = "__k_sum"
NUM = "__k_num"
TOTAL = "__k_total"
SIZE = "__k_size"
GRN = "__k_grn"
VAL = "__k_val"

# Groups with more rows than this take the range-segmented path; a plain
# window handles every smaller group within one task.
HOT_GROUP_ROWS = 1_000_000
# Rows that the sample is expected to hold of a group of just that size.
HOT_SAMPLE_ROWS = 1_000
# Most hot-group keys broadcast for the split; beyond it every group is segmented.
MAX_HOT_GROUPS = 100_000

_ORDERABLE = (
    T.NumericType,
    T.StringType,
    T.BooleanType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.BinaryType,
)


def _as_orders(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def tiebreak_orders(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Ascending orders on the remaining atomic columns.

    Appending them makes a sort total up to fully identical rows, so every
    pass over the same data numbers tied rows the same way.
    """
    skip = set(used)
    return [
        F.col(f.name).asc_nulls_first()
        for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, _ORDERABLE)
    ]


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns where NULL matches NULL; the right key columns are dropped."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{c}" for c in on])


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], hot_rows: int | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """``(plain, hot)``: the rows of groups with at most ``hot_rows`` rows, and of larger groups.

    A side is None when it is empty. Large groups are found in a sample of the
    keys, so near-unique groups cause no shuffle of the whole input. The sample
    decides only which way a group is computed, never its result; a group of
    half ``hot_rows`` or more can count as large. There are at most ``rows / hot_rows`` hot groups; their
    keys (checked to be at most ``MAX_HOT_GROUPS``) are broadcast, so the
    split itself moves no rows. ``hot_rows=0`` treats every group as hot.
    """
    hot_rows = HOT_GROUP_ROWS if hot_rows is None else hot_rows
    if hot_rows <= 0:
        return None, df
    fraction = min(1.0, HOT_SAMPLE_ROWS / hot_rows)
    seen = df.select(*keys) if fraction == 1 else df.select(*keys).sample(fraction, seed=0)
    big = (
        seen.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__k_gsize"))
        .filter(F.col("__k_gsize") > (hot_rows if fraction == 1 else hot_rows * fraction / 2))
        .select(*keys)
    )
    found = big.limit(MAX_HOT_GROUPS + 1).collect()
    if not found:
        return df, None
    if len(found) > MAX_HOT_GROUPS:
        return None, df
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(found, big.schema))
    return (
        null_safe_join(df, hot_keys, list(keys), "left_anti"),
        null_safe_join(df, hot_keys, list(keys), "left_semi"),
    )


def _union_parts(parts: Sequence[DataFrame | None]) -> DataFrame:
    present = [p for p in parts if p is not None]
    out = present[0]
    for more in present[1:]:
        out = out.unionByName(more)
    return out


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 2,
    rank_col: str | None = None,
) -> DataFrame:
    """At most ``n`` rows per group, first by ``order_by``.

    ``row_number`` compared with a literal lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task forwards at
    most ``n`` rows per group and a hot group costs no more than any other.
    The rank is returned only when ``rank_col`` is given.
    """
    w = Window.partitionBy(*keys).orderBy(*_as_orders(order_by))
    ranked = df.withColumn(LOCAL, F.row_number().over(w)).filter(F.col(LOCAL) <= n)
    if rank_col is None:
        return ranked.drop(LOCAL)
    return ranked.withColumn(rank_col, F.col(LOCAL).cast("bigint")).drop(LOCAL)


def _materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared scratch storage and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _segmented_windows(
    df: DataFrame,
    keys: Sequence[str],
    orders: list[Column],
    parts: int,
    extra: dict[str, Column],
    label: str,
    frame: tuple[int, int] | None = None,
) -> DataFrame:
    """Range-partition on (keys, orders), add SEG, LOCAL (row number in the
    segment's part of the group), SIZE (rows of that part) and the ``extra``
    aggregates over the per-segment window (with ROWS ``frame`` if given),
    and write it once."""
    sort_all = [F.col(k).asc_nulls_first() for k in keys] + orders
    seg = df.repartitionByRange(parts, *sort_all).withColumn(SEG, F.spark_partition_id())
    wl = Window.partitionBy(SEG, *keys).orderBy(*orders)
    local = seg.withColumn(LOCAL, F.row_number().over(wl))
    framed = wl.rowsBetween(*frame) if frame is not None else wl
    for name, agg in extra.items():
        local = local.withColumn(name, agg.over(framed))
    local = local.withColumn(SIZE, F.count(F.lit(1)).over(Window.partitionBy(SEG, *keys)))
    return _materialize(local, label)


def _span_offsets(local: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For groups continued from earlier segments, the rows already seen there.

    Returns ``(SEG, *keys, OFFSET)`` only where OFFSET > 0. Such a group is the first of its segment,
    so the result has at most one row per segment.
    """
    return _spans(local, keys).filter(F.col(OFFSET) > 0).select(SEG, *keys, OFFSET)


def _spans(local: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The segments of each group that lies in several, with SIZE, the rows before (OFFSET) and the group's TOTAL.

    Segments are contiguous ranges of the sort order, so only the first and last
    group of each segment can lie in others, and the result has at most two rows per segment.
    """
    firsts = local.filter(F.col(LOCAL) == 1).select(SEG, *keys, SIZE)
    kstruct = F.struct(*[F.col(k) for k in keys])
    bounds = firsts.groupBy(SEG).agg(F.min(kstruct).alias("lo"), F.max(kstruct).alias("hi"))
    edges = (
        bounds.select(SEG, F.explode(F.array("lo", "hi")).alias("__g"))
        .select(SEG, *[F.col(f"__g.{k}").alias(k) for k in keys])
        .distinct()
    )
    edge_sizes = null_safe_join(firsts, F.broadcast(edges), [SEG, *keys], "left_semi")
    before = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    return (
        edge_sizes.withColumn(OFFSET, F.coalesce(F.sum(SIZE).over(before), F.lit(0)))
        .withColumn(TOTAL, F.sum(SIZE).over(Window.partitionBy(*keys)))
        .filter(F.col(TOTAL) > F.col(SIZE))
        .select(SEG, *keys, SIZE, OFFSET, TOTAL)
    )


def global_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_index",
    parts: int | None = None,
) -> DataFrame:
    """Number all rows 1..N in ``order_by`` order, with no gaps or repeats.

    The table is range-partitioned and sorted within each part; a row's
    number is its position in the part plus the row count of all earlier
    parts (a table of one row per part, broadcast). No step puts the whole
    table in one partition.
    """
    parts = parts or shuffle_parts(df.sparkSession)
    orders = _as_orders(order_by)
    used = [c for c in order_by if isinstance(c, str)]
    orders = orders + tiebreak_orders(df, used)
    pos = (
        df.repartitionByRange(parts, *orders)
        .sortWithinPartitions(*orders)
        .withColumn(POS, F.monotonically_increasing_id())
        .withColumn(SEG, F.shiftright(F.col(POS), 33))
        .withColumn(LOCAL, F.col(POS).bitwiseAND(F.lit((1 << 33) - 1)))
        .drop(POS)
    )
    pos = _materialize(pos, "row-index")
    counts = pos.groupBy(SEG).agg(F.count(F.lit(1)).alias(CNT))
    before = Window.orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(SEG, F.coalesce(F.sum(CNT).over(before), F.lit(0)).alias(OFFSET))
    return (
        pos.join(F.broadcast(offsets), SEG, "inner")
        .withColumn(name, (F.col(OFFSET) + F.col(LOCAL) + 1).cast("bigint"))
        .drop(SEG, LOCAL, OFFSET)
    )


def group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "rn",
    parts: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """``row_number()`` within each group of ``keys``, balanced under skew.

    Equal to ``row_number().over(Window.partitionBy(*keys).orderBy(*order_by))``,
    where tied rows may come in either order.
    """
    parts = parts or shuffle_parts(df.sparkSession)
    orders = _as_orders(order_by)
    used = list(keys) + [c for c in order_by if isinstance(c, str)]
    orders = orders + tiebreak_orders(df, used)
    plain, hot = split_hot_groups(df, keys, hot_rows)
    if plain is not None:
        w = Window.partitionBy(*keys).orderBy(*orders)
        plain = plain.withColumn(name, F.row_number().over(w).cast("bigint"))
    if hot is not None:
        local = _segmented_windows(hot, keys, orders, parts, {}, "group-row-number")
        offsets = _span_offsets(local, keys)
        hot = (
            null_safe_join(local, F.broadcast(offsets), [SEG, *keys], "left")
            .withColumn(name, (F.col(LOCAL) + F.coalesce(F.col(OFFSET), F.lit(0))).cast("bigint"))
            .drop(SEG, LOCAL, OFFSET, SIZE)
        )
    return _union_parts([plain, hot])


def rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column | str,
    name: str,
    frame: tuple[int, int] = (-2, 0),
    parts: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Mean of the non-NULL ``value`` over a ROWS frame within each group.

    ``frame = (start, end)`` has the meaning of ``rowsBetween(start, end)``.
    A frame with ``start > end`` is empty and gives NULL
    on every row, as Spark does. Each range segment computes the frame
    locally. Rows near the edge of a segment whose group goes on in other
    segments add what their frame holds there. Both of
    those tables are bounded by the partition count.
    """
    start, end = frame
    if start > end:
        return df.withColumn(name, F.lit(None).cast("double"))
    parts = parts or shuffle_parts(df.sparkSession)
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    orders = _as_orders(order_by)
    used = list(keys) + [c for c in order_by if isinstance(c, str)]
    orders = orders + tiebreak_orders(df, used)
    plain, hot = split_hot_groups(df, keys, hot_rows)
    if plain is not None:
        w = Window.partitionBy(*keys).orderBy(*orders).rowsBetween(start, end)
        plain = plain.withColumn(name, F.avg(v).over(w))
    if hot is None:
        return plain
    local = _segmented_windows(
        hot.withColumn(VAL, v),
        keys,
        orders,
        parts,
        {SUM: F.sum(VAL), NUM: F.count(VAL)},
        "rolling-mean",
        frame=(start, end),
    )
    # A frame reaches other segments only from, and only to, this many rows at an edge.
    reach = max(abs(start), abs(end))
    edge = local.filter((F.col(LOCAL) <= reach) | (F.col(SIZE) - F.col(LOCAL) < reach)).select(SEG, *keys, LOCAL, VAL)
    near = null_safe_join(edge, F.broadcast(_spans(local, keys)), [SEG, *keys], "inner")
    row = F.col(LOCAL) + F.col(OFFSET)
    tails = near.select(*[F.col(k).alias(f"__t_{k}") for k in keys], row.alias(GRN), F.col(VAL).alias("__t_val"))
    # Each head names the rows it lacks, so a group with many segments is joined row by row.
    first, last = F.greatest(row + start, F.lit(1)), F.least(row + end, F.col(TOTAL))
    elsewhere = F.filter(F.sequence(first, last), lambda i: (i <= F.col(OFFSET)) | (i > F.col(OFFSET) + F.col(SIZE)))
    heads = near.where(first <= last).withColumn("__h_grn", F.explode(elsewhere))
    cond = tails[GRN] == heads["__h_grn"]
    for k in keys:
        cond = cond & heads[k].eqNullSafe(tails[f"__t_{k}"])
    fixes = (
        heads.join(tails, cond, "inner")
        .groupBy(SEG, *keys, LOCAL)
        .agg(F.sum("__t_val").alias("__c_sum"), F.count("__t_val").alias("__c_num"))
    )
    total_num = F.col(NUM) + F.coalesce(F.col("__c_num"), F.lit(0))
    total_sum = F.coalesce(F.col(SUM), F.lit(0.0)) + F.coalesce(F.col("__c_sum"), F.lit(0.0))
    hot = (
        null_safe_join(local, F.broadcast(fixes), [SEG, *keys, LOCAL], "left")
        .withColumn(name, F.when(total_num > 0, total_sum / total_num))
        .drop(SEG, LOCAL, SUM, NUM, SIZE, VAL, "__c_sum", "__c_num")
    )
    return _union_parts([plain, hot])


def running_count_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str,
    parts: int | None = None,
    position: str | None = None,
    hot_rows: int | None = None,
) -> tuple[DataFrame, str]:
    """Per row, how many rows of its group have a strictly smaller ``order_col``.

    Also returns the name of a column holding how many rows of the group
    share the row's value. Rows with equal ``(keys, order_col)`` always land
    in one range segment, so ``rank() - 1`` within the segment plus the
    group's count in earlier segments is exact. With ``position`` given, the
    row's 1-based place in its group's order is kept under that name (tied
    rows in either order, fixed by the one written copy).
    """
    parts = parts or shuffle_parts(df.sparkSession)
    ties = f"{name}_ties"
    order = [F.col(order_col).asc_nulls_first()]
    plain, hot = split_hot_groups(df, keys, hot_rows)
    if plain is not None:
        w = Window.partitionBy(*keys).orderBy(*order)
        plain = plain.withColumn(name, (F.rank().over(w) - 1).cast("bigint")).withColumn(
            ties, F.count(F.lit(1)).over(Window.partitionBy(*keys, order_col))
        )
        if position is not None:
            plain = plain.withColumn(position, F.row_number().over(w).cast("bigint"))
    if hot is None:
        return plain, ties
    sort_all = [F.col(k).asc_nulls_first() for k in keys] + order
    seg = hot.repartitionByRange(parts, *sort_all).withColumn(SEG, F.spark_partition_id())
    wl = Window.partitionBy(SEG, *keys).orderBy(*order)
    local = (
        seg.withColumn(LOCAL, F.row_number().over(wl))
        .withColumn("__rank", F.rank().over(wl) - 1)
        .withColumn(ties, F.count(F.lit(1)).over(Window.partitionBy(SEG, *keys, order_col)))
        .withColumn(SIZE, F.count(F.lit(1)).over(Window.partitionBy(SEG, *keys)))
    )
    local = _materialize(local, "running-count")
    offsets = _span_offsets(local, keys)
    out = (
        null_safe_join(local, F.broadcast(offsets), [SEG, *keys], "left")
        .withColumn(name, (F.col("__rank") + F.coalesce(F.col(OFFSET), F.lit(0))).cast("bigint"))
    )
    if position is not None:
        out = out.withColumn(
            position, (F.col(LOCAL) + F.coalesce(F.col(OFFSET), F.lit(0))).cast("bigint")
        )
    return _union_parts([plain, out.drop(SEG, LOCAL, OFFSET, SIZE, "__rank")]), ties


def weighted_count_below(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight: str,
    lt_name: str,
    le_name: str,
    parts: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Per row, the summed ``weight`` of its group's rows ordered below it, and at or below it.

    Rows of weight 0 act as probes: each learns how many weighted rows of
    its group lie under its value without being counted itself, which is
    an as-of lookup done as one sort. The work is balanced under skew like
    ``running_count_before``: equal ``(keys, order_col)`` rows share a range
    segment, and groups crossing segments add the weight of the earlier
    segments from a table of at most one row per segment.
    """
    parts = parts or shuffle_parts(df.sparkSession)
    order = [F.col(order_col).asc_nulls_first()]
    w = F.col(weight).cast("bigint")
    plain, hot = split_hot_groups(df, keys, hot_rows)
    if plain is not None:
        cum = F.sum(w).over(Window.partitionBy(*keys).orderBy(*order))
        plain = (
            plain.withColumn(le_name, cum.cast("bigint"))
            .withColumn(
                lt_name, (F.col(le_name) - F.sum(w).over(Window.partitionBy(*keys, order_col))).cast("bigint")
            )
        )
    if hot is None:
        return plain
    sort_all = [F.col(k).asc_nulls_first() for k in keys] + order
    seg = hot.repartitionByRange(parts, *sort_all).withColumn(SEG, F.spark_partition_id())
    wl = Window.partitionBy(SEG, *keys).orderBy(*order)
    local = (
        seg.withColumn(LOCAL, F.row_number().over(wl))
        .withColumn("__k_cum", F.sum(w).over(wl))
        .withColumn("__k_eq", F.sum(w).over(Window.partitionBy(SEG, *keys, order_col)))
        .withColumn(SIZE, F.sum(w).over(Window.partitionBy(SEG, *keys)))
    )
    local = _materialize(local, "weighted-count")
    offsets = _span_offsets(local, keys)
    off = F.coalesce(F.col(OFFSET), F.lit(0))
    hot = (
        null_safe_join(local, F.broadcast(offsets), [SEG, *keys], "left")
        .withColumn(le_name, (F.col("__k_cum") + off).cast("bigint"))
        .withColumn(lt_name, (F.col("__k_cum") - F.col("__k_eq") + off).cast("bigint"))
        .drop(SEG, LOCAL, OFFSET, SIZE, "__k_cum", "__k_eq")
    )
    return _union_parts([plain, hot])


def moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column | str,
    name: str = "moved_avg",
    frame: tuple[int, int] = (-2, 0),
    scale: int = 2,
    parts: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Every input row with the mean of ``value`` over a ROWS frame per group, rounded to ``scale``.

    Rounding is half up. The default frame is the row and the two before
    it; ``frame=(2, 0)`` is the empty frame, which gives NULL everywhere.
    """
    out = rolling_mean(df, keys, order_by, value, "__k_mean", frame=frame, parts=parts, hot_rows=hot_rows)
    return out.withColumn(name, F.round(F.col("__k_mean"), scale)).drop("__k_mean")
