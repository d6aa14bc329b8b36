"""Store revenue cleaning and statistics over ``store_weeks`` (Store, WeekInMonth, Revenue).

The table is typed by hand: NULLs in every column, exact repeats, outlier weeks and label
variants ('store 7', 'Store 7 '). Labels are compared exactly; nothing is trimmed or recased.
'Store 1' holds about 8% of rows, so per-store work is aggregation (partial, skew-safe) rather
than per-store windows, and medians come from value counts or mergeable sketches.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import name_by_map, name_by_regex, rename_all
from quarry.operators.binning import bucketize_by_spread
from quarry.operators.nulls import columns_with_nulls, keep_at_least_present, null_counts, rows_with_nulls
from quarry.operators.profile import describe_columns
from quarry.operators.quantiles import approx_quantile, lower_quantile
from quarry.operators.reshape import pivot_sum, unpivot_keep_nulls
from quarry.sources import read_table

STORE_COLUMNS = ["Store", "WeekInMonth", "Revenue"]


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_weeks")


# --------------------------------------------------------------------------- missing values

def store_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per column of the store table, in one row."""
    return null_counts(_stores(spark, data_dir))


STORE_NULL_PROFILE_SQL = """
select count(*) filter (where Store is null) as Store, count(*) filter (where WeekInMonth is null) as WeekInMonth,
       count(*) filter (where Revenue is null) as Revenue from store_weeks
"""


def store_columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the store table's columns holding a NULL."""
    return columns_with_nulls(_stores(spark, data_dir))


STORE_COLUMNS_WITH_NULLS_SQL = """
select column_name from (
  select 'Store' as column_name, count(*) filter (where Store is null) as n from store_weeks
  union all select 'WeekInMonth', count(*) filter (where WeekInMonth is null) from store_weeks
  union all select 'Revenue', count(*) filter (where Revenue is null) from store_weeks) where n > 0
"""


def store_rows_with_nulls(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Store rows with a NULL in any chosen column."""
    return rows_with_nulls(_stores(spark, data_dir), cols)


STORE_ROWS_WITH_NULLS_SQL = """
select * from store_weeks where Store is null or WeekInMonth is null or Revenue is null
"""


def store_drop_null_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows without any missing value."""
    return _stores(spark, data_dir).dropna(how="any")


STORE_DROP_NULL_ANY_SQL = """
select * from store_weeks where Store is not null and WeekInMonth is not null and Revenue is not null
"""


def store_drop_null_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows except those that are entirely empty."""
    return _stores(spark, data_dir).dropna(how="all")


STORE_DROP_NULL_ALL_SQL = """
select * from store_weeks where Store is not null or WeekInMonth is not null or Revenue is not null
"""


def store_drop_null_subset(spark: SparkSession, data_dir: str, cols=("Store", "WeekInMonth")) -> DataFrame:
    """Store rows with both a store label and a week."""
    return _stores(spark, data_dir).dropna(how="any", subset=list(cols))


STORE_DROP_NULL_SUBSET_SQL = "select * from store_weeks where Store is not null and WeekInMonth is not null"


def store_drop_null_threshold(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Store rows with at least ``n`` present values."""
    return keep_at_least_present(_stores(spark, data_dir), n)


STORE_DROP_NULL_THRESHOLD_SQL = """
select * from store_weeks
where (cast(Store is not null as int) + cast(WeekInMonth is not null as int) + cast(Revenue is not null as int)) >= 2
"""


def store_fill_revenue_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows with missing revenue set to zero."""
    return _stores(spark, data_dir).fillna(0, ["Revenue"])


STORE_FILL_REVENUE_ZERO_SQL = "select Store, WeekInMonth, coalesce(Revenue, 0) as Revenue from store_weeks"


def store_fill_text(spark: SparkSession, data_dir: str, value: str = "X") -> DataFrame:
    """A text fill value applies only to text columns; numeric NULLs stay NULL."""
    return _stores(spark, data_dir).fillna(value)


STORE_FILL_TEXT_SQL = "select coalesce(Store, 'X') as Store, WeekInMonth, Revenue from store_weeks"


# --------------------------------------------------------------------------- duplicates and latest

def store_dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows with exact repeats removed (NULLs compare equal)."""
    return _stores(spark, data_dir).dropDuplicates()


STORE_DEDUPE_ROWS_SQL = "select distinct * from store_weeks"


def store_one_row_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole input row per store label (which one is arbitrary); runs as an aggregation
    with partial aggregation, so a label holding many rows is reduced inside each task."""
    return _stores(spark, data_dir).dropDuplicates(["Store"])


def store_latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest reported week per label. A max aggregate gives the same answer as ranking rows
    per label and keeping the first, without sorting any label's rows in one task."""
    return _stores(spark, data_dir).groupBy("Store").agg(F.max("WeekInMonth").alias("WeekInMonth"))


STORE_LATEST_WEEK_SQL = "select Store, max(WeekInMonth) as WeekInMonth from store_weeks group by Store"


# --------------------------------------------------------------------------- statistics

def store_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of every store column."""
    return describe_columns(_stores(spark, data_dir))


STORE_DESCRIBE_SQL = """
select 'Store' as column_name, count(Store) as count, cast(null as double) as mean, cast(null as double) as stddev,
       min(Store) as min, max(Store) as max from store_weeks
union all
select 'WeekInMonth', count(WeekInMonth), avg(WeekInMonth), stddev_samp(WeekInMonth),
       cast(min(WeekInMonth) as varchar), cast(max(WeekInMonth) as varchar) from store_weeks
union all
select 'Revenue', count(Revenue), avg(Revenue), stddev_samp(Revenue),
       cast(min(Revenue) as varchar), cast(max(Revenue) as varchar) from store_weeks
"""


def store_revenue_mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of revenue per store label."""
    return (_stores(spark, data_dir).groupBy("Store")
            .agg(F.avg("Revenue").alias("avg_revenue"), F.stddev_samp("Revenue").alias("stddev_revenue")))


STORE_REVENUE_MEAN_STDDEV_SQL = """
select Store, avg(Revenue) as avg_revenue, stddev_samp(Revenue) as stddev_revenue from store_weeks group by Store
"""


def store_revenue_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median, as a data value, from the value counts of Revenue."""
    m = lower_quantile(_stores(spark, data_dir), "Revenue", 0.5, out_col="median_revenue")
    return m.select(F.col("median_revenue").cast("double"))


STORE_REVENUE_MEDIAN_SQL = "select cast(quantile_disc(Revenue, 0.5) as double) as median_revenue from store_weeks"


def store_revenue_median_approx(spark: SparkSession, data_dir: str, eps: float = 0.001) -> DataFrame:
    """Median revenue from a quantile sketch with rank error ``eps``."""
    return _stores(spark, data_dir).agg(approx_quantile("Revenue", 0.5, eps).cast("double").alias("median_revenue"))


def _median_imputer(df: DataFrame, store: str, eps: float):
    staged = df.withColumn("RevenueD", F.col("Revenue").cast("double"))
    # The imputer's median comes from the same quantile sketch; a tenth of ``eps`` keeps its rank
    # within ``eps`` (see approx_quantile_accuracy).
    imputer = Imputer(inputCols=["RevenueD"], outputCols=["RevenueD"], strategy="median", relativeError=eps / 10)
    return staged, imputer.fit(staged.filter(F.col("Store") == store))


def store_revenue_impute_median(spark: SparkSession, data_dir: str, store: str = "Store 1",
                                eps: float = 0.001) -> DataFrame:
    """A median learned on one store's rows fills every missing revenue of the whole table."""
    staged, model = _median_imputer(_stores(spark, data_dir), store, eps)
    return model.transform(staged).select(*STORE_COLUMNS, "RevenueD")


def store_impute_surrogate(spark: SparkSession, data_dir: str, store: str = "Store 1",
                           eps: float = 0.001) -> DataFrame:
    """The median revenue learned from one store's rows."""
    _, model = _median_imputer(_stores(spark, data_dir), store, eps)
    return model.surrogateDF.select(F.col("RevenueD").cast("double"))


# --------------------------------------------------------------------------- bins

def _store_rows(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    return _stores(spark, data_dir).filter(F.col("Store") == store)


def store_week_bins(spark: SparkSession, data_dir: str, store: str = "Store 1") -> DataFrame:
    """One store's week numbers binned at edges set by their mean and deviation."""
    rows = _store_rows(spark, data_dir, store)
    return bucketize_by_spread(rows, "WeekInMonth").select("WeekInMonth", "Bin")


def store_week_bin_histogram(spark: SparkSession, data_dir: str, store: str = "Store 1") -> DataFrame:
    """Rows per spread bin of one store's weeks."""
    return store_week_bins(spark, data_dir, store).groupBy("Bin").count()


_BINS_CTE = """
with s as (select * from store_weeks where Store = 'Store 1'),
     e as (select greatest(avg(WeekInMonth) - stddev_samp(WeekInMonth), 0) as e0, avg(WeekInMonth) as e1,
                  avg(WeekInMonth) + stddev_samp(WeekInMonth) as e2 from s),
     b as (select WeekInMonth, cast(case when WeekInMonth is null then null when WeekInMonth < e0 then -1
                  when WeekInMonth < e1 then 0 when WeekInMonth < e2 then 1 else 2 end as double) as Bin from s, e)
"""
STORE_WEEK_BINS_SQL = _BINS_CTE + "select * from b"
STORE_WEEK_BIN_HISTOGRAM_SQL = _BINS_CTE + "select Bin, count(*) as count from b group by Bin"


# --------------------------------------------------------------------------- reshaping

# Store labels laid out as columns by the week-by-store pivot.
PIVOT_STORES = ["Store 1", "Store 2"]


def store_week_pivot(spark: SparkSession, data_dir: str, stores=tuple(PIVOT_STORES)) -> DataFrame:
    """Week-by-store revenue: one row per week value (NULL included), one summed column per
    listed store label."""
    return pivot_sum(_stores(spark, data_dir), "WeekInMonth", "Store", "Revenue", list(stores))


STORE_WEEK_PIVOT_SQL = """
select WeekInMonth, sum(Revenue) filter (where Store = 'Store 1') as "Store 1",
       sum(Revenue) filter (where Store = 'Store 2') as "Store 2" from store_weeks group by WeekInMonth
"""


def store_week_unpivot(spark: SparkSession, data_dir: str, stores=tuple(PIVOT_STORES)) -> DataFrame:
    """The pivot turned back into long rows, keeping empty cells as NULL revenue."""
    wide = store_week_pivot(spark, data_dir, stores)
    return unpivot_keep_nulls(wide, ["WeekInMonth"], list(stores), "Store", "Revenue")


STORE_WEEK_UNPIVOT_SQL = f"""
with p as ({STORE_WEEK_PIVOT_SQL})
select WeekInMonth, 'Store 1' as Store, "Store 1" as Revenue from p
union all select WeekInMonth, 'Store 2', "Store 2" from p
"""


def store_week_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per store and week for all stores, as long rows by week."""
    return (_stores(spark, data_dir).groupBy("Store", "WeekInMonth").agg(F.sum("Revenue").alias("Revenue"))
            .orderBy(F.col("WeekInMonth").asc_nulls_first()))


STORE_WEEK_REVENUE_SQL = """
select Store, WeekInMonth, cast(sum(Revenue) as bigint) as Revenue from store_weeks group by all
"""


def store_column_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Statistics of the week and revenue columns of one store, or of each store in turn."""
    rows = _stores(spark, data_dir)
    rows = rows if store is None else rows.filter(F.col("Store") == store)
    long = rows.select("Store", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                                   for c in ("WeekInMonth", "Revenue")])))
    return long.groupBy("Store", "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))


STORE_COLUMN_STATS_SQL = """
with long as (select Store, 'WeekInMonth' as column_name, WeekInMonth as v from store_weeks
              union all select Store, 'Revenue', Revenue from store_weeks)
select Store, column_name, count(v) as count, avg(v) as mean, stddev_samp(v) as stddev, min(v) as min, max(v) as max
from long group by Store, column_name
"""


def name_report(df: DataFrame) -> DataFrame:
    """How each column would be renamed by the character map and by the letters-and-digits
    rule, after checking that both renamings apply cleanly to ``df`` (no empty or repeated names)."""
    by_map = rename_all(df, name_by_map).columns
    by_regex = rename_all(df, name_by_regex).columns
    rows = [(i + 1, c, m, r) for i, (c, m, r) in enumerate(zip(df.columns, by_map, by_regex))]
    return df.sparkSession.createDataFrame(rows, "position int, original string, by_map string, by_regex string")
