"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens 1995; binary decomposition after Volf 2002).

Each byte is decomposed into eight binary decisions, each identified by the preceding bits. Every decision has its own
context tree over the preceding bytes. A node computes a Krichevsky-Trofimov (KT) estimate from its counts and mixes it
with its children's estimates, weighted by their likelihood on the training data. This averages over all tree prunings.

The estimates are independent of data order, so the model only needs the counts of n-grams (a byte plus its context),
and a byte's code length is a function of its n-gram.

Subtrees rooted at two bytes of context are independent, so each is processed within a single task. Regardless of corpus
size, a subtree has at most 256 ** 3 n-grams, and the shared upper levels have at most 256 * 255 nodes each.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from matchloom.llm.batches import flatten_binary
from matchloom.llm.unit_tables import TermSplitter
from matchloom.workspace import ship_library, get_shuffle_partitions

MAX_DEPTH = 4
SUBTREE_DEPTH = 2

# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text symbol.
BOUNDARY_BYTE = 0xFF

# Target number of n-grams per task. Drops to as little as 1/50 of this when there is spare parallelism.
NGRAMS_PER_TASK = 500_000

_SUBTREE_ROOTS_SCHEMA = "name long, zeros double, ones double, evidence double"
_CODE_LENGTHS_SCHEMA = "unit long, uses long, count long, code_bits double"


class Level(NamedTuple):
    """The tree nodes at one depth, sorted by key.

    ``names`` holds the node keys: the context (most recent byte first) followed by the decision. ``counts`` holds each
    node's zero and one counts. ``evidence`` is the log of the weighted probability of those bits, and ``own_share`` is
    the fraction of that probability contributed by the node's own KT estimate.
    """

    names: np.ndarray
    counts: np.ndarray
    evidence: np.ndarray
    own_share: np.ndarray

    @classmethod
    def gathered(
        cls, keys: np.ndarray, counts: np.ndarray, child_evidence: np.ndarray | None
    ) -> "Level":
        """Build a level by aggregating rows by node key. ``child_evidence`` is None for the deepest level."""
        keys, node_indices = np.unique(keys, return_inverse=True)
        zeros, ones = (
            np.bincount(node_indices, column, len(keys)) for column in counts.T
        )
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - 2 * math.lgamma(0.5)
        )
        evidence = (
            log_kt
            if child_evidence is None
            else np.logaddexp(
                log_kt, np.bincount(node_indices, child_evidence, len(keys))
            )
            - math.log(2)
        )
        kt_weight = np.exp(log_kt - evidence) / (1 if child_evidence is None else 2)
        return cls(keys, np.stack([zeros, ones], axis=1), evidence, kt_weight)

    def parents(self) -> "Level":
        return Level.gathered(
            _parent_context_keys(self.names), self.counts, self.evidence
        )

    def predict(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each bit by mixing its node's KT estimate with ``child_probs``."""
        node_indices = np.searchsorted(self.names, keys)
        estimate = (self.counts[node_indices, bits] + 0.5) / (
            self.counts.sum(axis=1)[node_indices] + 1
        )
        return (
            self.own_share[node_indices] * estimate
            + np.maximum(1 - self.own_share[node_indices], 0) * child_probs
        )


def byte_ngrams(depth: int = MAX_DEPTH) -> TermSplitter:
    """Return a splitter that emits each byte of a text, then an end-of-text symbol, with ``depth`` bytes of context.

    ASCII letters are lowercased first.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SUBTREE_DEPTH} and {MAX_DEPTH}")
    return TermSplitter(partial(_extract_ngrams, depth), "long")


def with_code_lengths(ngram_counts: DataFrame, depth: int = MAX_DEPTH) -> DataFrame:
    """Add ``code_bits``, the negative log2 probability of the predicted byte, to materialized ``byte_ngrams`` counts.

    The model is trained on ``count`` only; an n-gram with a count of 0 is scored but does not affect the model.
    """
    ship_library(ngram_counts.sparkSession)
    task_load = ngram_counts.count() / NGRAMS_PER_TASK
    num_tasks = max(
        1,
        math.ceil(task_load),
        min(
            get_shuffle_partitions(ngram_counts.sparkSession), math.ceil(50 * task_load)
        ),
    )
    subtree_key = expr(
        f"shiftright(unit, {8 * (depth - SUBTREE_DEPTH)}) & {256**SUBTREE_DEPTH - 1}"
    )
    by_task = ngram_counts.withColumn(
        "task", pmod(xxhash64(subtree_key), lit(num_tasks))
    ).groupBy("task")
    subtree_roots = by_task.applyInArrow(
        lambda ngrams: _summarize_subtree_roots(ngrams, depth), _SUBTREE_ROOTS_SCHEMA
    )
    parent_totals = subtree_roots.groupBy("name").sum("zeros", "ones", "evidence")
    keys, zeros, ones, evidence = (
        column.to_numpy() for column in parent_totals.toArrow().columns
    )
    parent_level = Level.gathered(keys, np.stack([zeros, ones], axis=1), evidence)
    upper_levels = [parent_level, parent_level.parents()]
    return by_task.applyInArrow(
        lambda ngrams: _compute_code_lengths(ngrams, depth, upper_levels),
        _CODE_LENGTHS_SCHEMA,
    )


def _extract_ngrams(
    depth: int, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the n-grams and their count per text.

    Each n-gram is packed into a little-endian integer, with the predicted byte highest and the oldest byte lowest.
    """
    data, offsets = flatten_binary(pc.ascii_lower(texts))
    padded = np.insert(
        data, np.repeat(offsets, [*[depth] * len(texts), depth + 8]), BOUNDARY_BYTE
    )
    sizes = np.diff(offsets) + 1
    run_lengths = np.stack([sizes, np.full(len(texts), depth - 1)], axis=1).ravel()
    is_ngram = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    windows = np.ndarray(len(is_ngram), "<i8", padded, strides=(1,))
    return (
        pa.array(windows[is_ngram] & (256 ** (depth + 1) - 1)).dictionary_encode(),
        sizes,
    )


def _build_subtrees(
    ngrams: pa.Table, depth: int, bit_index: int
) -> tuple[np.ndarray, np.ndarray, list[Level]]:
    """For one bit position, return each n-gram's leaf key and bit, and the subtree levels (deepest first)."""
    symbols, contexts = np.divmod(ngrams["unit"].to_numpy(), 256**depth)
    keys = contexts << 8 | (256 + symbols) >> (8 - bit_index)
    bits = symbols >> (7 - bit_index) & 1
    counts = ngrams["count"].to_numpy()[:, None] * (bits[:, None] == np.arange(2))
    levels = [Level.gathered(keys, counts, None)]
    for _ in range(depth - SUBTREE_DEPTH):
        levels.append(levels[-1].parents())
    return keys, bits, levels


def _summarize_subtree_roots(ngrams: pa.Table, depth: int) -> pa.Table:
    """Return the counts and evidence of each subtree root, keyed by its parent node in the upper levels."""
    root_levels = [
        _build_subtrees(ngrams, depth, bit_index)[2][-1] for bit_index in range(8)
    ]
    keys, counts, evidence, _ = map(np.concatenate, zip(*root_levels))
    return pa.table(
        {
            "name": _parent_context_keys(keys),
            "zeros": counts[:, 0],
            "ones": counts[:, 1],
            "evidence": evidence,
        }
    )


def _compute_code_lengths(
    ngrams: pa.Table, depth: int, upper_levels: list[Level]
) -> pa.Table:
    code_bits = np.zeros(len(ngrams))
    for bit_index in range(8):
        keys, bits, levels = _build_subtrees(ngrams, depth, bit_index)
        probs = 0.5
        for level in levels + upper_levels:
            probs = level.predict(keys, bits, probs)
            keys = _parent_context_keys(keys)
        code_bits -= np.log2(probs)
    return ngrams.select(["unit", "uses", "count"]).append_column(
        "code_bits", pa.array(code_bits)
    )


def _parent_context_keys(keys: np.ndarray) -> np.ndarray:
    """Return each node's parent key by dropping the oldest context byte and keeping the decision."""
    return keys >> 16 << 8 | keys & 255


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[inverse]
