import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col

from matchloom.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.llm.support import documents, records, canonicalize_rows


def test_assigns_contiguous_slots_and_colocates_equal_keys(spark, rows):
    docs = documents(spark, rows)
    sharded_df = assign_shards(docs, "doc_id", uniform_shard_weights(4))
    assert sharded_df.dtypes == [*docs.dtypes, ("shard", "int"), ("slot", "bigint")]
    results = records(sharded_df)
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in results:
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_key[row["doc_id"]].add(row["shard"])
    assert canonicalize_rows(
        (row["doc_id"], row["text"], row["source"]) for row in results
    ) == canonicalize_rows(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())


def test_assignment_is_idempotent_and_independent_of_partitioning(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(500)]
    first_df = assign_shards(
        documents(spark, rows, 1), "doc_id", uniform_shard_weights(5)
    )
    second_df = assign_shards(
        documents(spark, rows[::-1], 7), "doc_id", uniform_shard_weights(5)
    )
    assert canonicalize_rows(records(first_df)) == canonicalize_rows(records(second_df))
    assert canonicalize_rows(
        records(assign_shards(first_df, "doc_id", uniform_shard_weights(5)))
    ) == canonicalize_rows(records(first_df))


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 3: 2, 9: 5}
    counts = dict(
        spark.range(80_000).groupBy(shard_for_key(col("id"), weights)).count().collect()
    )
    assert counts == pytest.approx(
        {shard: 10_000 * weight for shard, weight in weights.items()}, rel=0.03
    )


def test_key_maps_to_shard_with_highest_rendezvous_score(spark):
    weights = {0: 1, 3: 2, 9: 5}
    keys = [None, *range(-50, 200)]

    def rendezvous_score(key: int | None, shard: int) -> float:
        # Spark's xxhash64 hashes each non-null value using the previous hash as the seed, starting from 42.
        hash_value = 42
        for value in [
            (7).to_bytes(4, "little"),
            *([] if key is None else [str(key)]),
            shard.to_bytes(4, "little"),
        ]:
            hash_value = xxhash.xxh64_intdigest(
                value if isinstance(value, bytes) else value.encode(), hash_value
            )
        return -weights[shard] / math.log(((hash_value >> 12) + 0.5) / 2**52)

    result_df = documents(spark, [(key, "") for key in keys]).select(
        "doc_id", shard_for_key(col("doc_id"), weights, seed=7)
    )
    assert dict(result_df.collect()) == {
        key: max(weights, key=lambda shard: rendezvous_score(key, shard))
        for key in keys
    }


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    moved_df = find_moved_rows(
        spark.range(34_000), "id", uniform_shard_weights(16), uniform_shard_weights(17)
    )
    assert Counter(row.to_shard for row in moved_df.collect()) == pytest.approx(
        {16: 2_000}, rel=0.08
    )


def test_removing_shard_moves_only_its_rows(spark):
    moved_df = find_moved_rows(
        spark.range(2_000), "id", uniform_shard_weights(3), {0: 1, 2: 1}
    )
    assert {row.from_shard for row in moved_df.collect()} == {1}


@pytest.mark.parametrize("weights", [{}, {0: 1, 1: 0}])
def test_weights_must_be_positive(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(spark.range(300), "id", uniform_shard_weights(3))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert canonicalize_rows(records(written_df)) == canonicalize_rows(
        records(sharded_df)
    )
