"""As-of joins and rolling aggregates that are robust to hot keys.

A window partitioned by key would sort a hot key in a single task. Instead, a hot key's history is split into time
buckets of roughly equal size, and the lookback rows each bucket needs are copied into it, so that buckets can be
processed independently.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from matchloom.operators.keys import top_per_key
from matchloom.operators.skew import HotKeys


def _with_time_buckets(
    rows: DataFrame, hot_keys: HotKeys, is_history: Column, depth: int
) -> DataFrame:
    """Add the time bucket ``_period`` and copy the ``depth`` preceding history rows into each, flagged ``_carried``."""
    if not hot_keys.pieces:
        return rows.withColumns({"_period": lit(0), "_carried": lit(False)})
    num_buckets = hot_keys.piece_count
    max_buckets = max(hot_keys.pieces.values())
    quantiles = [i / max_buckets for i in range(1, max_buckets)]
    boundaries = sorted(
        set(
            rows.filter(num_buckets > 1).approxQuantile(
                "time", quantiles, 0.1 / max_buckets
            )
        )
    ) or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketed_df = (
        Bucketizer(splits=splits, inputCol="time", outputCol="_step")
        .transform(rows)
        .withColumn(
            "_period",
            floor(col("_step") * num_buckets / (len(boundaries) + 1)).cast("int"),
        )
        .drop("_step")
    )

    # Later buckets only need a bucket's last rows, each until `depth` newer rows push it out of the lookback.
    # The window below therefore holds at most `depth` rows per bucket.
    hot_history_df = bucketed_df.filter((num_buckets > 1) & is_history)
    bucket_tails_df = top_per_key(
        hot_history_df, [hot_keys.column, "_period"], [desc("time"), desc("id")], depth
    )
    expiry_bucket = lead("_period", depth).over(
        Window.partitionBy(hot_keys.column).orderBy("time", "id")
    )
    lookback_df = (
        bucket_tails_df.withColumn("_until", coalesce(expiry_bucket, num_buckets - 1))
        .filter("_until > _period")
        .withColumn("_period", explode(expr("sequence(_period + 1, _until)")))
        .select(*bucketed_df.columns, lit(True).alias("_carried"))
    )
    return bucketed_df.withColumn("_carried", lit(False)).unionByName(lookback_df)


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, hot_keys: HotKeys, output_col: str
) -> DataFrame:
    """Add to each left row the latest right row with the same key at or before its time.

    The match is stored in the struct ``output_col``, which is null if there is none. Both sides must have the key
    column of ``hot_keys``, a numeric ``time`` and an ``id``, all non-null. Among right rows with equal times, the
    highest id is the latest.
    """
    right_structs_df = right_df.select(
        hot_keys.column, "time", "id", struct(*right_df.columns).alias(output_col)
    )
    combined_df = left_df.unionByName(
        right_structs_df, allowMissingColumns=True
    ).withColumn("_probe", col(output_col).isNull())
    cumulative_window = (
        Window.partitionBy(hot_keys.column, "_period")
        .orderBy("time", "_probe", "id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _with_time_buckets(combined_df, hot_keys, ~col("_probe"), depth=1)
        .withColumn(
            output_col, last(output_col, ignorenulls=True).over(cumulative_window)
        )
        .filter("_probe")
        .select(*left_df.columns, output_col)
    )


def with_rolling_aggregates(
    rows: DataFrame, hot_keys: HotKeys, depth: int, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` over the ``depth`` latest rows with the same key and a strictly earlier time.

    Rows must have the key column of ``hot_keys``, a numeric ``time`` and a unique ``id``, all non-null. Among rows
    with equal times the highest id is the latest, but such rows are excluded from each other's aggregates.
    """
    ordered_window = Window.partitionBy(hot_keys.column, "_period").orderBy(
        "time", "id"
    )
    lookback_window = ordered_window.rowsBetween(-depth, -1)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The lookback frame is only correct for the first row at each time, so forward-fill its result to tied rows.
    is_first_at_time = ~lag("time").over(ordered_window).eqNullSafe(col("time"))
    aggregates_struct = struct(
        *(
            aggregate.over(lookback_window).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
    return (
        _with_time_buckets(rows, hot_keys, lit(True), depth)
        .withColumn("_recent", when(is_first_at_time, aggregates_struct))
        .withColumn(
            "_recent", last("_recent", ignorenulls=True).over(cumulative_window)
        )
        .filter(~col("_carried"))
        .select(*rows.columns, "_recent.*")
    )
