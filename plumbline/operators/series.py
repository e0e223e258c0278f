"""Time series analysis: missing years, spikes, latest values, trends, forecasts and shape clustering.

Each series is deduplicated to one value per year before it is sorted or collected, so a task holds at most
one row per series and year.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import array_sum, clamp, sorted_quantile
from plumbline.functions.periods import MIN_VALID_YEAR, is_valid_year
from plumbline.operators.align import is_valid_observation
from plumbline.runtime import materialise

SERIES_KEY = ["indicator", "source", "country_iso3"]
ANNUAL_SERIES_KEY = ["indicator", "country_iso3"]

# On the natural log scale: a factor of about 1.6, and roughly the maximum value of a double.
_LOG_OUTLIER_THRESHOLD = 0.5
_MAX_LOG_VALUE = 700.0

_SHAPES_PER_TASK = 10_000


def get_yearly_values(facts_df: DataFrame) -> DataFrame:
    """Return one finite value per series and year, keeping the maximum for duplicate keys."""
    return (
        facts_df.filter(is_valid_observation())
        .groupBy(*SERIES_KEY, "year")
        .agg(F.max("value").alias("value"))
    )


def find_missing_year_ranges(facts_df: DataFrame) -> DataFrame:
    """Find ranges of missing years in each annual series. These leave nearby surveys with incomplete windows."""
    years = F.sort_array(F.collect_set("year")).alias("years")

    def get_range_after(year: Column, index: Column) -> Column:
        return F.struct(
            (year + 1).alias("from_year"),
            (F.get("years", index + 1) - 1).alias("to_year"),
        )

    missing_ranges = F.filter(
        F.transform("years", get_range_after),
        lambda span: span["from_year"] <= span["to_year"],
    )
    return (
        facts_df.filter(_is_annual() & is_valid_observation() & is_valid_year())
        .groupBy(*ANNUAL_SERIES_KEY)
        .agg(years)
        .select(*ANNUAL_SERIES_KEY, F.inline(missing_ranges))
        .withColumn("n_years", F.col("to_year") - F.col("from_year") + 1)
    )


def detect_spikes(facts_df: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find annual values more than `factor` times above or below both adjacent years, e.g. decimal point errors."""
    year_window = Window.partitionBy(*ANNUAL_SERIES_KEY).orderBy("year")
    value = F.col("value")
    neighbour_columns = ("value_before", "value_after")

    def get_neighbour_value(offset: int) -> Column:
        is_adjacent = (
            F.lead("year", offset).over(year_window)
            == F.col("year").cast("bigint") + offset
        )
        return F.when(is_adjacent, F.lead("value", offset).over(year_window))

    direction = F.when(value > factor * F.greatest(*neighbour_columns), "up").when(
        factor * value < F.least(*neighbour_columns), "down"
    )
    return (
        get_yearly_values(facts_df.filter(_is_annual() & _is_positive()))
        .withColumns(
            {
                "value_before": get_neighbour_value(-1),
                "value_after": get_neighbour_value(1),
            }
        )
        .select(
            *ANNUAL_SERIES_KEY,
            "year",
            "value",
            *neighbour_columns,
            direction.alias("direction"),
        )
        .dropna()
    )


def latest_values(facts_df: DataFrame) -> DataFrame:
    """Return each series' latest value, its change per year since the previous value, and its country rank."""
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("year"))
    rank_window = Window.partitionBy("indicator", "source").orderBy(F.desc("value"))
    change_per_year = (F.col("value") - F.col("previous_value")) / (
        F.col("year") - F.col("previous_year")
    )
    return (
        get_yearly_values(facts_df.filter(is_valid_year()))
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= 2)
        .withColumns(
            {
                f"previous_{name}": F.lead(name).over(recency_window)
                for name in ("year", "value")
            }
        )
        .filter(F.col("age") == 1)
        .drop("age")
        .withColumns(
            {
                "change_per_year": change_per_year,
                "country_rank": F.rank().over(rank_window),
            }
        )
    )


def fit_trends(facts_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a log-linear trend to each series. A `yearly_factor` of 0.97 means a 3% decline per year.

    `scatter_factor` is the typical ratio between an observed value and the fitted trend.
    """
    log_value, year = F.log("value"), F.col("year")
    slope = F.regr_slope(log_value, year)
    residual_sum_squares = F.greatest(
        F.regr_syy(log_value, year) - slope * F.regr_sxy(log_value, year), F.lit(0.0)
    )
    return (
        get_yearly_values(facts_df.filter(is_valid_year() & _is_positive()))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.exp(slope).alias("yearly_factor"),
            F.exp(F.avg(log_value) + slope * (F.max(year) - F.avg(year))).alias(
                "fitted_last"
            ),
            F.exp(F.sqrt(residual_sum_squares / F.count("*"))).alias("scatter_factor"),
        )
        .filter(F.col("n_years") >= min_years)
    )


def backtest_forecast(
    facts_df: DataFrame,
    last_training_year: int = 2020,
    horizon: int = 3,
    min_years: int = 10,
    lookback: int = 7,
) -> DataFrame:
    """Forecast `horizon` years past `last_training_year` and return the predictions with the published values.

    The forecast extrapolates the median growth rate of the last `lookback` changes. It starts from the last
    training value unless that value is an outlier, so a single decimal point error does not distort it.
    """
    point = F.struct("year", "value")
    is_training = F.col("year") <= last_training_year
    series_df = (
        get_yearly_values(facts_df.filter(_is_annual() & _is_positive()))
        .filter(F.col("year").between(MIN_VALID_YEAR, last_training_year + horizon))
        .groupBy(*ANNUAL_SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(is_training, point)), asc=False).alias(
                "past"
            ),
            F.collect_list(F.when(~is_training, point)).alias("published"),
        )
        .filter(F.array_size("past") >= max(min_years, lookback + 1))
    )
    last_point = F.col("past")[0]
    growth = F.col("growth")

    def compute_log_growth(later: Column, earlier: Column) -> Column:
        return (F.log(later["value"]) - F.log(earlier["value"])) / (
            later["year"] - earlier["year"]
        )

    def extrapolate_to_last_year(earlier: Column) -> Column:
        return F.log(earlier["value"]) + growth * (last_point["year"] - earlier["year"])

    median_level = _median(F.transform(F.slice("past", 1, 3), extrapolate_to_last_year))
    is_inlier = (
        F.abs(F.log(last_point["value"]) - F.col("typical_level"))
        < _LOG_OUTLIER_THRESHOLD
    )
    log_forecast = F.col("level") + growth * (F.col("year") - F.col("last.year"))
    return (
        series_df.withColumn(
            "growth",
            _median(
                F.zip_with(
                    F.slice("past", 1, lookback),
                    F.slice("past", 2, lookback),
                    compute_log_growth,
                )
            ),
        )
        .withColumn("typical_level", median_level)
        .withColumn(
            "level",
            F.when(is_inlier, F.log(last_point["value"])).otherwise(
                F.col("typical_level")
            ),
        )
        .select(
            *ANNUAL_SERIES_KEY,
            "level",
            "growth",
            last_point.alias("last"),
            F.inline("published"),
        )
        .select(
            *ANNUAL_SERIES_KEY,
            "year",
            F.col("value").alias("actual"),
            F.col("last.value").alias("last_value"),
            F.exp(clamp(log_forecast, -_MAX_LOG_VALUE, _MAX_LOG_VALUE)).alias(
                "predicted"
            ),
        )
    )


def cluster_shapes(
    facts_df: DataFrame,
    first_year: int = 2000,
    last_year: int = 2019,
    n_clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster complete annual series by shape with k-means and compute each one's `distance` to its centroid.

    A shape is the series' mean-centred log values, which makes the clustering scale-invariant.
    """
    log_values = F.sort_array(
        F.collect_list(F.struct("year", F.log("value").alias("log")))
    )["log"]
    shapes_df = materialise(
        get_yearly_values(
            facts_df.filter(
                _is_annual()
                & _is_positive()
                & F.col("year").between(first_year, last_year)
            )
        )
        .groupBy(*ANNUAL_SERIES_KEY)
        .agg(log_values.alias("logs"))
        .filter(F.array_size("logs") == last_year - first_year + 1)
        .select(*ANNUAL_SERIES_KEY, _subtract_mean(F.col("logs")).alias("shape"))
    )
    n_shapes = shapes_df.count()
    if n_shapes == 0:
        return shapes_df.select(
            *ANNUAL_SERIES_KEY, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    shapes_df = shapes_df.withColumn("features", array_to_vector("shape"))
    # Random initialisation depends on partitioning and row order, so derive both from the data alone.
    partitioned_df = shapes_df.repartition(
        n_shapes // _SHAPES_PER_TASK + 1, *ANNUAL_SERIES_KEY
    )
    # Unlike the block solver, the row solver handles fewer distinct shapes than clusters.
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=200,
        tol=1e-3,
        solver="row",
        predictionCol="cluster",
    )
    model = kmeans.fit(partitioned_df.sortWithinPartitions(*ANNUAL_SERIES_KEY))
    centroid = F.lit([centre.tolist() for centre in model.clusterCenters()])[
        F.col("cluster")
    ]
    distance = F.sqrt(
        array_sum(F.zip_with("shape", centroid, lambda x, y: (x - y) ** 2))
    )
    return model.transform(shapes_df).select(
        *ANNUAL_SERIES_KEY, "cluster", distance.alias("distance")
    )


def _is_annual() -> Column:
    return F.col("source") == "WHO"


def _is_positive() -> Column:
    return F.col("value") > 0


def _median(values: Column) -> Column:
    return sorted_quantile(F.sort_array(values), 0.5)


def _subtract_mean(values: Column) -> Column:
    means = F.array_repeat(
        array_sum(values) / F.array_size(values), F.array_size(values)
    )
    return F.zip_with(values, means, lambda value, mean: value - mean)
