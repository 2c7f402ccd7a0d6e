"""Sentiment time series: bucketed means, moving averages, shift detection and rankings."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.calendar import as_utc, bucket_label, bucket_start, utc_date
from threadmood.operators import tallies
from threadmood.operators.communities import filter_by_community
from threadmood.scaling.ordering import with_share_rank
from threadmood.scaling.scratch import materialize

# Look-back period (in days) and moving average window size (in buckets) for each grain.
LOOK_BACK_DAYS = {"hour": 4, "day": 30, "week": 90, "month": 365}
SMOOTHING_WINDOWS = {"hour": 12, "day": 7, "week": 4, "month": 3}
HOURLY_SMOOTHING_WINDOWS = (6, 12, 24)

MEAN_COLUMNS = tuple(f"avg_{label}" for label in tallies.REPORT_LABEL_ORDER)
SERIES_KEYS = ("subreddit_name", "grain")


def compute_sentiment_trends(
    posts: DataFrame,
    comments: DataFrame,
    now: datetime | None = None,
    community: str | None = None,
    look_back_days: Mapping[str, int] = LOOK_BACK_DAYS,
) -> DataFrame:
    """Compute mean scores per community, ``grain`` and ``bucket``, for all grains in one scan.

    Each grain includes labelled comments created at or after ``now`` minus its look-back period,
    including those dated after ``now``. The cutoff is not aligned to a bucket boundary, so the
    first bucket may be partial.
    """
    buckets = aggregate_by_bucket(
        *filter_by_community(community, posts, comments), now, look_back_days
    )
    return buckets.select(*SERIES_KEYS, "bucket", *tallies.mean_score_columns())


def aggregate_by_bucket(
    posts: DataFrame,
    comments: DataFrame,
    now: datetime | None = None,
    look_back_days: Mapping[str, int] = LOOK_BACK_DAYS,
) -> DataFrame:
    """Compute the per-bucket sums and counts used by ``compute_sentiment_trends``."""
    created = F.col("created_datetime")
    cutoffs = {
        grain: get_cutoff_time(now, days) for grain, days in look_back_days.items()
    }
    bucket_starts = {
        grain: F.when(created >= cutoff, bucket_start(created, grain))
        for grain, cutoff in cutoffs.items()
    }
    recent = comments.filter(created >= min(cutoffs.values()))
    aggregates = tallies.by_community(posts, recent, **bucket_starts)
    if len(bucket_starts) > 1:
        # Few rows remain per community. One shuffle serves the merge and any moving averages.
        aggregates = aggregates.repartition("subreddit_name")
    return _merge_per_grain(aggregates, list(bucket_starts))


def compute_trend_for_grain(
    posts: DataFrame,
    comments: DataFrame,
    grain: str,
    now: datetime | None = None,
    community: str | None = None,
) -> DataFrame:
    """Compute one grain's trend in ascending order, with the bucket column named after the grain."""
    trend = compute_sentiment_trends(
        posts, comments, now, community, {grain: LOOK_BACK_DAYS[grain]}
    )
    return (
        trend.withColumnRenamed("bucket", grain)
        .drop("grain")
        .orderBy("subreddit_name", grain)
    )


def get_cutoff_time(now: datetime | None, days: int) -> datetime:
    """Return the UTC timestamp ``days`` before ``now``, which defaults to the current time."""
    return as_utc(now or datetime.now(UTC)) - timedelta(days=days)


def roll_up(hourly: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Roll up aggregates per community and ``hour`` into counts and means for each grain."""
    bucketed = hourly.withColumns(
        {grain: bucket_start("hour", grain) for grain in grains}
    )
    buckets = _merge_per_grain(bucketed, grains)
    return buckets.select(
        *SERIES_KEYS, "bucket", "comments_count", *tallies.mean_score_columns()
    )


def _merge_per_grain(aggregates: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Merge aggregates with one bucket start column per grain, null where it excludes the row."""
    if len(grains) == 1:
        # Skipping the unpivot lets Spark reuse any existing partitioning and avoid a shuffle.
        per_grain = aggregates.withColumns(
            {"grain": F.lit(grains[0]), "start": F.col(grains[0])}
        )
    else:
        id_columns = ["subreddit_name", *tallies.TALLY_TYPES]
        per_grain = aggregates.unpivot(
            id_columns, list(grains), "grain", "start"
        ).dropna(subset="start")
    merged = tallies.merge(per_grain, *SERIES_KEYS, "start")
    return merged.withColumn("bucket", bucket_label("start", F.col("grain")))


def moving_average(
    column: str, window_size: int, partition_by: Sequence[str], order_by: str
) -> Column:
    """Return the simple moving average over the last ``window_size`` rows, without filling gaps.

    Each series has one row per calendar bucket, so partition size does not grow with comment volume.
    """
    trailing_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(1 - window_size, 0)
    )
    return F.avg(column).over(trailing_window)


def with_moving_averages(
    trends: DataFrame, window_sizes: Mapping[str, int] = SMOOTHING_WINDOWS
) -> DataFrame:
    """Add an ``_ma`` column per mean to ``compute_sentiment_trends`` output, windowed per grain."""

    def build_ma_column(column: str) -> Column:
        per_grain = (
            F.when(
                F.col("grain") == grain,
                moving_average(column, size, SERIES_KEYS, "bucket"),
            )
            for grain, size in window_sizes.items()
        )
        return F.coalesce(*per_grain)

    return trends.withColumns(
        {f"{column}_ma": build_ma_column(column) for column in MEAN_COLUMNS}
    )


def compute_moving_averages_by_window(
    trends: DataFrame, window_sizes: Sequence[int] = HOURLY_SMOOTHING_WINDOWS
) -> DataFrame:
    """Smooth ``compute_sentiment_trends`` output, returning one row per bucket and ``ma_window``."""
    ma_structs = [
        F.struct(
            F.lit(size).alias("ma_window"),
            *(
                moving_average(column, size, SERIES_KEYS, "bucket").alias(
                    f"{column}_ma"
                )
                for column in MEAN_COLUMNS
            ),
        )
        for size in window_sizes
    ]
    with_averages = trends.withColumn("choices", F.array(*ma_structs))
    return with_averages.select(*SERIES_KEYS, "bucket", F.inline("choices"))


def unpivot_trends(trends: DataFrame) -> DataFrame:
    """Unpivot ``compute_sentiment_trends`` output to ``sentiment`` and ``score`` for stacked bars."""
    return trends.unpivot(
        [*SERIES_KEYS, "bucket"], list(MEAN_COLUMNS), "sentiment", "score"
    )


def detect_sentiment_shifts(
    posts: DataFrame,
    comments: DataFrame,
    baseline_days: int = 30,
    min_baseline_days: int = 7,
    num_stddevs: float = 2.0,
) -> DataFrame:
    """Classify each community's daily mean negative score as ``up``, ``down`` or ``steady``.

    The baseline consists of the daily means from the preceding ``baseline_days`` calendar days.
    ``shift`` is null if fewer than ``min_baseline_days`` of them have data.
    """
    scored = comments.filter(F.col("negative_score").isNotNull())
    daily = tallies.by_community(posts, scored, day=utc_date("created_datetime"))
    daily = daily.withColumn("avg_negative", tallies.mean("negative"))
    daily_window = Window.partitionBy("subreddit_name").orderBy(F.unix_date("day"))
    baseline_window = daily_window.rangeBetween(-baseline_days, -1)
    day_count = F.count("*").over(baseline_window)
    baseline_mean = F.avg("avg_negative").over(baseline_window)
    # The epsilon keeps floating-point noise on a constant baseline from being flagged as a shift.
    threshold = num_stddevs * F.stddev_samp("avg_negative").over(baseline_window) + 1e-9
    change = F.col("avg_negative") - baseline_mean
    shift = (
        F.when(change > threshold, "up")
        .when(change < -threshold, "down")
        .otherwise("steady")
    )
    return daily.select(
        "subreddit_name",
        F.col("day").cast("string"),
        "comments_count",
        "avg_negative",
        day_count.cast("int").alias("baseline_days"),
        baseline_mean.alias("baseline_negative"),
        F.when(day_count >= min_baseline_days, shift).alias("shift"),
    )


def rank_communities_by_sentiment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Rank communities each month by their positive minus negative share of comments.

    ``previous_rank`` is the rank in the previous calendar month, or null if the community had no
    labelled comments that month.
    """
    month = F.trunc(utc_date("created_datetime"), "month")
    net_share = (F.col("positive_count") - F.col("negative_count")) / F.col(
        "comments_count"
    )
    monthly = tallies.by_community(posts, comments, month=month).select(
        "month", "subreddit_name", "comments_count", net_share.alias("net_share")
    )
    ranked = with_share_rank(
        materialize(monthly, "monthly-mood"),
        "month",
        "net_share",
        spread_by="subreddit_name",
    )
    monthly_window = Window.partitionBy("subreddit_name").orderBy("month")
    is_consecutive_month = F.lag("month").over(monthly_window) == F.add_months(
        "month", -1
    )
    rank = F.col("rank").cast("int")
    return ranked.select(
        F.col("month").cast("string"),
        "subreddit_name",
        "comments_count",
        "net_share",
        rank.alias("mood_rank"),
        F.when(is_consecutive_month, F.lag(rank).over(monthly_window)).alias(
            "previous_rank"
        ),
    )
