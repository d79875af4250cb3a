"""Descriptive and missing-data profiles of a table.

Every profile is one or two aggregates over the table; ratios that need a
group total use a window over the aggregated rows, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from trellis.operators.numbering import running_totals
from trellis.session import fresh_dir
from trellis.sources.tables import write_table


def _missing(df: DataFrame, name: str, blank_is_missing: bool) -> Column:
    c = F.col(f"`{name}`")
    if blank_is_missing and isinstance(df.schema[name].dataType, StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, category, n``: frequency of every value as text, null kept."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = text.unpivot([], list(cols), "column_name", "category")
    return long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"))


def proportions(df: DataFrame, col: str) -> DataFrame:
    """``value, n, share`` over non-null values of ``col``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def conditional_shares(df: DataFrame, given: str, factors: Sequence[str]) -> DataFrame:
    """``factor, outcome, category, n, share`` with share = P(category given outcome)."""
    text = df.select(F.col(given).alias("outcome"),
                     *[F.col(c).cast("string").alias(c) for c in factors])
    long = text.unpivot(["outcome"], list(factors), "factor", "category")
    counts = long.groupBy("factor", "outcome", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("factor", "outcome")
    return counts.select("factor", "outcome", "category", "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


def mosaic_table(df: DataFrame, x: str, y: str, facet: str | None = None) -> DataFrame:
    """Two-way table with mosaic widths P(x [given facet]) and heights P(y given x).

    Rows with a null in any of the columns are left out.
    """
    keys = ([facet] if facet else []) + [x, y]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    counts = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    outer = Window.partitionBy(*([facet] if facet else []))
    column = Window.partitionBy(*([facet] if facet else []), x)
    return counts.select(*keys, "n",
                         (F.sum("n").over(column) / F.sum("n").over(outer)).alias("width"),
                         (F.col("n") / F.sum("n").over(column)).alias("height"))


def exact_quantiles(counts: DataFrame, value: str, by: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """``by..., n`` and one column per entry of ``probs``, from ``by..., value, n, before`` rows.

    ``before`` counts the smaller values of the group. A quantile between two
    values is interpolated linearly.
    """
    total = counts.groupBy(*by).agg(F.sum("n").alias("_n"))
    rows = counts.join(total, list(by))

    def at(place):
        return F.max(F.when((F.col("before") <= place) & (place < F.col("before") + F.col("n")), F.col(value)))

    found = []
    for name, p in probs.items():
        place = F.lit(p) * (F.col("_n") - 1)
        found += [at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}")]

    def between(name, p):
        low, high, place = F.col(f"_low_{name}"), F.col(f"_high_{name}"), F.lit(p) * (F.col("n") - 1)
        return (low + (place - F.floor(place)) * (high - low)).alias(name)

    return rows.groupBy(*by).agg(F.sum("n").alias("n"), *found).select(*by, "n", *[between(*q) for q in probs.items()])


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """``by..., n, q1, median, q3, lower_whisker, upper_whisker, n_outliers``.

    Quartiles interpolate linearly between order statistics; whiskers are
    the most extreme values within 1.5 IQR of the quartiles. All of it comes from
    one table of different values and their counts.
    """
    v = F.col(value)
    counts = write_table(df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n")),
                         fresh_dir(df.sparkSession, "value-counts"))
    counts = running_totals(counts, "n", by, value)
    q = exact_quantiles(counts, value, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    lo = F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    inside = (v >= lo) & (v <= hi)
    return counts.withColumnRenamed("n", "_count").join(q, list(by)).groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("_count"))).alias("n_outliers"))


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quantiles (values present in the data) per group.

    The rank error is at most ``n / accuracy``.
    """
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_p"))
    return agg.select(*by, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def grouped_histogram(df: DataFrame, value: str, group: str, width: float, bins: int) -> DataFrame:
    """``group, band, n`` for bands 1..bins of ``ceil(value / width)``, empty bands kept.

    Band 1 also holds values at or below 0 and the last band everything
    above ``(bins - 1) * width``.
    """
    v = F.col(value)
    band = F.least(F.greatest(F.ceil(v / F.lit(width)), F.lit(1)), F.lit(bins)).cast("int")
    data = df.where(v.isNotNull())
    counts = data.groupBy(group, band.alias("band")).agg(F.count(F.lit(1)).alias("_n"))
    grid = data.select(group).distinct().select(group, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("band"))
    return grid.join(counts, [group, "band"], "left").select(
        group, "band", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"))


def scatter_density(df: DataFrame, x: str, y: str, x_width: float, y_width: float) -> DataFrame:
    """``x_bin, y_bin, n`` over rows where both values are present."""
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return data.groupBy(F.floor(F.col(x) / F.lit(x_width)).cast("bigint").alias("x_bin"),
                        F.floor(F.col(y) / F.lit(y_width)).cast("bigint").alias("y_bin")) \
        .agg(F.count(F.lit(1)).alias("n"))


def pair_histograms(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """``col_x, col_y, x_bin, y_bin, n`` for every ordered pair of numeric columns.

    Each column is cut into ``bins`` equal-width bins between its non-null
    minimum and maximum; the maximum falls in the last bin.
    """
    stats = df.agg(*[F.min(c).alias(f"_min_{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"_max_{i}") for i, c in enumerate(cols)])

    def bin_of(i: int, c: str) -> Column:
        lo = stats.select(f"_min_{i}").scalar()
        hi = stats.select(f"_max_{i}").scalar()
        v = F.col(c).cast("double")
        raw = F.floor(F.lit(bins) * (v - lo) / (hi - lo)).cast("int") + F.lit(1)
        return F.when(v.isNull(), F.lit(None)).when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))

    binned = df.select(*[bin_of(i, c).alias(f"_b{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(cx).alias("col_x"), F.lit(cy).alias("col_y"),
                               F.col(f"_b{i}").alias("x_bin"), F.col(f"_b{j}").alias("y_bin"))
                      for i, cx in enumerate(cols) for j, cy in enumerate(cols)])
    cells = binned.select(F.explode(pairs).alias("_p")).select("_p.*") \
        .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return cells.groupBy("col_x", "col_y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def null_counts(df: DataFrame, table_name: str, blank_is_missing: bool = True) -> DataFrame:
    """``table_name, column_name, n_rows, n_missing`` in one aggregate over the table."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(df, c, blank_is_missing)).alias(f"_m{i}") for i, c in enumerate(cols)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
        for i, c in enumerate(cols)])).alias("_c"))
    return long.select(F.lit(table_name).alias("table_name"), "_c.column_name",
                       F.col("_rows").alias("n_rows"), "_c.n_missing")


def missing_map(df: DataFrame, order_col: str, block: int) -> DataFrame:
    """``block_id, column_name, share``: share of missing values per column in row blocks."""
    cols = [c for c in df.columns if c != order_col]
    block_id = F.floor(F.col(order_col) / F.lit(block)).cast("bigint").alias("block_id")
    agg = df.groupBy(block_id).agg(*[F.avg(_missing(df, c, True).cast("double")).alias(f"_s{i}")
                                     for i, c in enumerate(cols)])
    long = agg.select("block_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}").alias("share"))
        for i, c in enumerate(cols)])).alias("_c"))
    return long.select("block_id", "_c.column_name", "_c.share")


def missing_patterns(df: DataFrame) -> DataFrame:
    """``pattern, n, pattern_rank, n_missing_columns``: distinct sets of missing columns.

    Column names in a pattern are ordered by the column's total missing
    count (descending), then by position. One aggregate gives those totals
    (one number per column) before the patterns are counted.
    """
    cols = df.columns
    totals = null_counts(df, "t").collect()
    position = {c: i for i, c in enumerate(cols)}
    order = sorted(cols, key=lambda c: (-next(r.n_missing for r in totals if r.column_name == c), position[c]))
    names = [F.when(_missing(df, c, True), F.lit(c)) for c in order]
    flags = df.select(F.concat_ws(",", *names).alias("pattern"),
                      sum(_missing(df, c, True).cast("int") for c in order).alias("_k"))
    counts = flags.groupBy("pattern", "_k").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("pattern"))
    return counts.select("pattern", "n", F.row_number().over(w).cast("int").alias("pattern_rank"),
                         F.col("_k").cast("int").alias("n_missing_columns"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, column_position, kind, n_rows, n_non_null``."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_k{i}")
                                                    for i, c in enumerate(cols)])
    kinds = ["numeric" if isinstance(f.dataType, NumericType) else "categorical" for f in df.schema.fields]
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_position"),
                 F.lit(kinds[i]).alias("kind"), F.col(f"_k{i}").alias("n_non_null"))
        for i, c in enumerate(cols)])).alias("_c"))
    return long.select(F.lit(table_name).alias("table_name"), "_c.column_name", "_c.column_position",
                       "_c.kind", F.col("_rows").alias("n_rows"), "_c.n_non_null")


def outcome_rate(df: DataFrame, by: str, outcome: str) -> DataFrame:
    """``by, n, n_events, rate``: rows, rows with the 0/1 outcome set, and their share."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                              F.sum(F.col(outcome).cast("bigint")).alias("n_events")) \
        .withColumn("rate", F.col("n_events") / F.col("n"))


def exact_quartiles(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """``by..., n, q1, median, q3, minimum, maximum`` with linear interpolation."""
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.min(v).alias("minimum"), F.max(v).alias("maximum"))
    return agg.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"), "minimum", "maximum")
