"""Score how predictable each text is under language models trained on the corpus itself.

Junk, other languages and random strings have high bits per byte, while boilerplate scores very low. The main model uses
byte-level context tree weighting (``context_tree``); a word unigram model with add-one smoothing is the baseline. Both
are trained on the full training set without pruning.

Both models need only counts, which are additive. A corpus therefore has to be counted only once, and saved models can
be merged in any combination.
"""

import hashlib
import json
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit, octet_length

from matchloom.llm.context_tree import MAX_DEPTH, byte_ngrams, with_code_lengths
from matchloom.llm.corpus import doc_id, text_or_empty
from matchloom.llm.unit_tables import (
    MAX_BROADCAST_TERMS,
    TermLookup,
    TermSplitter,
    count_terms,
    sum_term_values,
)
from matchloom.llm.words import split_words
from matchloom.sources import files
from matchloom.workspace import Scratch, run_concurrently

_DIGEST_BYTES = hashlib.sha256().digest_size


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids hash as empty strings."""
    return crc32(text_or_empty("doc_id").cast("binary")) % num_folds == fold


def save_text_model(docs: DataFrame, path: str, depth: int = MAX_DEPTH) -> None:
    """Save the term counts of the ``text`` column to the new directory ``path``, for use by ``score_texts``.

    The model is only usable once the write has completed. Texts are preprocessed as in ``score_texts``, and empty input
    produces an empty model.
    """
    texts = docs.select(lit(False).alias("held_out"), text_or_empty().alias("text"))
    for name, splitter in _build_unit_extractors(depth).items():
        count_terms(texts, splitter).drop("uses").write.parquet(f"{path}/{name}")
    files.write_new_text(
        docs.sparkSession, f"{path}/summary.json", json.dumps({"depth": depth})
    )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = MAX_DEPTH,
    head_units: int = MAX_BROADCAST_TERMS,
    saved: Sequence[str] = (),
) -> DataFrame:
    """Score every row with models trained on the rows where ``held_out`` is not true, merged with any ``saved`` models.

    To score one corpus against another, save the reference corpus's model and hold out all rows. ASCII letters are
    lowercased. The result has ``doc_id``, ``held_out`` and:

    - ``score``, the log10 probability of the text's bytes and end-of-text marker under the context tree model, and
      ``bits_per_byte``, its code length per byte with the marker counted as one byte;
    - ``base_score``, the log10 probability under the unigram model, whose tokens are the words plus an end-of-text
      marker. ``n_tokens`` is the token count, ``n_known`` the number seen in training, and ``train_tokens`` the total
      token count of the training set.

    A null or empty text consists of only the marker, and long texts are not truncated. Rows with null or duplicate ids
    are treated as ordinary documents, and every duplicate contributes to training. Without training data each byte
    costs 8 bits. Other columns are ignored, and empty input produces empty output. ``head_units`` limits the broadcast
    size and does not affect scores.
    """
    spark = docs.sparkSession
    for path in saved:
        if json.loads(files.read_text(spark, f"{path}/summary.json"))["depth"] != depth:
            raise ValueError(f"{path} was not saved with a depth of {depth}")
    texts = docs.select(
        doc_id(),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    splitters = _build_unit_extractors(depth)
    with Scratch(spark) as scratch:
        counts = [
            _merge_saved_counts(count_terms(texts, splitter), name, saved)
            for name, splitter in splitters.items()
        ]
        token_counts, ngram_counts = run_concurrently(spark, scratch.table, counts)
        total_tokens, vocab_size = token_counts.selectExpr(
            "coalesce(sum(count), 0)", "count_if(count > 0)"
        ).first()
        unigrams = token_counts.filter("uses > 0").selectExpr(
            "unit",
            "uses",
            "1D AS n_tokens",
            "double(count > 0) AS n_known",
            f"log10((count + 1) / {total_tokens + vocab_size + 1}D) AS base_score",
        )
        code_lengths = scratch.table(
            with_code_lengths(ngram_counts, depth).filter("uses > 0")
        )
        lookups = [
            TermLookup(
                splitters["tokens"], unigrams, ("n_tokens", "n_known", "base_score")
            ),
            TermLookup(splitters["grams"], code_lengths, ("code_bits",)),
        ]
        sums = sum_term_values(
            texts.withColumn("n_bytes", octet_length("text")), lookups, head_units
        )
    return sums.selectExpr(
        "doc_id",
        "held_out",
        "bigint(n_tokens) AS n_tokens",
        "bigint(n_known) AS n_known",
        f"{total_tokens}L AS train_tokens",
        "base_score",
        f"code_bits * {-math.log10(2)!r}D AS score",
        "code_bits / (n_bytes + 1) AS bits_per_byte",
    )


def _build_unit_extractors(depth: int) -> dict[str, TermSplitter]:
    return {"tokens": TermSplitter(_tokens, "binary"), "grams": byte_ngrams(depth)}


def _merge_saved_counts(
    counts: DataFrame, table_name: str, saved: Sequence[str]
) -> DataFrame:
    """Add the counts in each ``saved`` model's ``table_name`` table. Terms found only there have zero ``uses``."""
    if not saved:
        return counts
    saved_counts = counts.sparkSession.read.parquet(
        *(f"{path}/{table_name}" for path in saved)
    ).withColumn("uses", lit(0))
    return (
        counts.unionByName(saved_counts)
        .groupBy("unit")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split each text into words plus an empty-string end marker. Long words are hashed to keep keys short."""
    words, counts = split_words(texts)
    vocab = words.dictionary.cast(pa.binary())
    is_long = pc.greater_equal(pc.binary_length(vocab), _DIGEST_BYTES)
    digests = pa.array(
        [hashlib.sha256(word).digest() for word in vocab.filter(is_long).to_pylist()],
        pa.binary(),
    )
    vocab = pa.concat_arrays(
        [pc.replace_with_mask(vocab, is_long, digests), pa.array([b""])]
    )
    token_ids = np.insert(words.indices.to_numpy(), np.cumsum(counts), len(vocab) - 1)
    return pa.DictionaryArray.from_arrays(token_ids, vocab), counts + 1
