"""Shard rows by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each key is scored against every shard and assigned to the one with the highest score. A score depends only on the
key, the shard ID and the shard's weight. Adding a shard therefore moves rows only into that shard, and removing a
shard moves only the rows it held.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zip_with,
)

from matchloom.llm.corpus import uniform
from matchloom.operators.skew import allow_skew_join

# Row numbering splits each shard into 2 ** STRIPE_BITS stripes so that no task has to hold an entire shard.
STRIPE_BITS = 12


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float], seed: int = 0) -> Column:
    """Return the shard ID for ``key``. Each shard is selected with probability proportional to its weight.

    Keys are hashed as strings, so widening the key's type does not change assignments. Null is a valid key.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform_hash = uniform(xxhash64(lit(seed), key.cast("string"), shard))
        return struct((-weight / log(uniform_hash)).alias("bid"), shard.alias("shard"))

    scores = zip_with(
        lit(list(weights)),
        lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Mapping[int, float], seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index within the shard in seeded random order.

    Rows with equal keys, including null, go to the same shard but get distinct slots, distributed by a hash of the
    row's content. Long texts are hashed without truncation. Existing ``shard`` and ``slot`` columns are replaced.
    Empty input produces empty output.
    """
    df, row = df.drop("shard", "slot"), col("row")
    hashable_cols = [
        row[name]
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed_df = df.select(struct("*").alias("row")).withColumns(
        {
            "shard": shard_for_key(row[key], weights, seed),
            "draw": xxhash64(lit(seed), *hashable_cols),
        }
    )
    striped_df = hashed_df.withColumn("stripe", shiftright("draw", 64 - STRIPE_BITS))
    shard_window = Window.partitionBy("shard").orderBy("stripe")
    offsets_df = (
        striped_df.groupBy("shard", "stripe")
        .count()
        .select(
            "shard",
            "stripe",
            (F.sum("count").over(shard_window) - col("count")).alias("first_slot"),
        )
    )
    index_in_stripe = (
        row_number().over(Window.partitionBy("shard", "stripe").orderBy("draw")) - 1
    )
    indexed_df = striped_df.withColumn("place", index_in_stripe).join(
        allow_skew_join(offsets_df), ["shard", "stripe"]
    )
    return indexed_df.select(
        "row.*", "shard", (col("first_slot") + col("place")).alias("slot")
    )


def find_moved_rows(
    df: DataFrame,
    key: str,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    seed: int = 0,
) -> DataFrame:
    """Return the rows that change shard under the new weights, adding or replacing ``from_shard`` and ``to_shard``."""
    shard_cols = {
        "from_shard": shard_for_key(col(key), old_weights, seed),
        "to_shard": shard_for_key(col(key), new_weights, seed),
    }
    return df.withColumns(shard_cols).filter("from_shard != to_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard with one slot range per file."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
