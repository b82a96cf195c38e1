"""Count the terms of a corpus, such as words, and sum per-term lookup values over each text.

The lookup table grows with the corpus, so it cannot be broadcast, and a join on it would be skewed by the most frequent
terms. Splitting the table solves both problems. The *head*, a bounded number of the most frequent terms, is broadcast
for a map-side lookup. Only the *tail* of rare terms is joined, so the join has no hot keys.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2
from pyspark.sql.types import StructType

from matchloom.llm.batches import (
    iter_chunks,
    build_list_array,
    lengths_to_parent_indices,
    coalesce_batches,
)
from matchloom.llm.corpus import with_node_ids
from matchloom.workspace import Scratch, materialize, ship_library

# About 10 MB to broadcast and 30 MB of worker memory.
MAX_BROADCAST_TERMS = 250_000

# Approximate number of partial counts that a task combines map-side before the shuffle.
COMBINE_BUFFER_ROWS = 1_000_000

_BUCKETS_PER_DOUBLING = 16


class TermSplitter(NamedTuple):
    """``split`` returns the flattened terms of a batch and each text's term count. Terms are short ``type`` values."""

    split: Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]
    type: str


class TermLookup(NamedTuple):
    """A materialized ``table`` of every term (``unit``) in the texts, its frequency (``uses``) and double ``values``."""

    units: TermSplitter
    table: DataFrame
    values: tuple[str, ...]


def count_terms(texts: DataFrame, units: TermSplitter) -> DataFrame:
    """Count each term (``unit``) of ``text`` over all rows (``uses``) and over rows not ``held_out`` (``count``)."""
    ship_library(texts.sparkSession)
    schema = f"unit {units.type}, uses long, count long"
    partial_counts = texts.select("text", "held_out").mapInArrow(
        partial(_count_partition_terms, units), schema
    )
    return partial_counts.groupBy("unit").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_term_values(
    texts: DataFrame,
    lookups: Sequence[TermLookup],
    head_units: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Replace ``text`` with the sum of each lookup value over its terms, and return the materialized result."""
    spark = texts.sparkSession
    passthrough = texts.drop("text")
    ship_library(spark)
    heads = [
        (
            lookup.units,
            spark.sparkContext.broadcast(_collect_frequent_terms(lookup, head_units)),
        )
        for lookup in lookups
    ]
    added_fields_ddl = ", ".join(
        f"{', '.join(f'{name} double' for name in value_cols)}, tail_{i} array<struct<unit: {units.type}, times: long>>"
        for i, (units, _, value_cols) in enumerate(lookups)
    )
    with Scratch(spark) as scratch:
        schema = StructType(
            [*passthrough.schema, *StructType.fromDDL(added_fields_ddl)]
        )
        result = head_sums = scratch.table(
            with_node_ids(
                texts.mapInArrow(partial(_sum_frequent_term_values, heads), schema)
            )
        )
        for i, (_, table, value_cols) in enumerate(lookups):
            tail_sums = (
                head_sums.select("node", inline(f"tail_{i}"))
                .join(table.hint("merge"), "unit")
                .groupBy("node")
                .agg(
                    *(
                        F.sum(col("times") * col(name)).alias(f"rest_of_{name}")
                        for name in value_cols
                    )
                )
            )
            result = result.join(tail_sums.hint("merge"), "node", "left")
        total_exprs = (
            f"{name} + coalesce(rest_of_{name}, 0) AS {name}"
            for lookup in lookups
            for name in lookup.values
        )
        return materialize(result.selectExpr(*passthrough.columns, *total_exprs))


def _collect_frequent_terms(lookup: TermLookup, max_terms: int) -> pd.DataFrame:
    """Collect the most frequent terms' values, indexed by term, in whole frequency buckets up to ``max_terms`` rows."""
    bucketed = lookup.table.withColumn(
        "band", floor(log2("uses") * _BUCKETS_PER_DOUBLING)
    )
    bucket_counts = sorted(bucketed.groupBy("band").count().collect(), reverse=True)
    running_totals = itertools.accumulate(count for _, count in bucket_counts)
    cutoff_bucket = next(
        (
            bucket
            for (bucket, _), total in zip(bucket_counts, running_totals)
            if total > max_terms
        ),
        -1,
    )
    return (
        bucketed.where(col("band") > cutoff_bucket)
        .select("unit", *lookup.values)
        .toArrow()
        .to_pandas()
        .set_index("unit")
    )


def _count_partition_terms(
    units: TermSplitter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        terms, lengths = units.split(chunk["text"])
        term_ids = terms.indices.to_numpy()
        held_out = np.repeat(chunk["held_out"].to_numpy(zero_copy_only=False), lengths)
        total_counts, held_out_counts = (
            np.bincount(ids, minlength=len(terms.dictionary))
            for ids in (term_ids, term_ids[held_out])
        )
        return pa.record_batch(
            {
                "unit": terms.dictionary,
                "uses": total_counts,
                "count": total_counts - held_out_counts,
            }
        )

    for partial_counts in coalesce_batches(
        map(count_chunk, iter_chunks(batches)), COMBINE_BUFFER_ROWS
    ):
        sums = partial_counts.group_by("unit", use_threads=False).aggregate(
            [("uses", "sum"), ("count", "sum")]
        )
        yield from sums.select(["unit", "uses_sum", "count_sum"]).rename_columns(
            partial_counts.column_names
        ).to_batches()


def _sum_frequent_term_values(
    heads: Sequence[tuple[TermSplitter, Broadcast]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        result = chunk.drop_columns("text")
        for i, (units, head) in enumerate(heads):
            terms, lengths = units.split(chunk["text"])
            term_ids = terms.indices.to_numpy()
            text_indices = lengths_to_parent_indices(lengths)
            vocab_size = len(terms.dictionary)
            head_indices = head.value.index.get_indexer(
                terms.dictionary.to_numpy(zero_copy_only=False)
            )
            for name, values in head.value.items():
                term_values = np.append(values, 0.0)[head_indices]
                result = result.append_column(
                    name,
                    pa.array(
                        np.bincount(text_indices, term_values[term_ids], len(chunk))
                    ),
                )
            in_tail = (head_indices < 0)[term_ids]
            pair_keys, counts = np.unique(
                text_indices[in_tail] * vocab_size + term_ids[in_tail],
                return_counts=True,
            )
            tail = pa.StructArray.from_arrays(
                [terms.dictionary.take(pair_keys % vocab_size), counts],
                ["unit", "times"],
            )
            result = result.append_column(
                f"tail_{i}", build_list_array(tail, pair_keys // vocab_size, len(chunk))
            )
        yield result
