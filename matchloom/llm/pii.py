"""PII detection: regex matching for strict formats, and gradient-boosted trees over high-recall candidates for the rest.

The model is fitted once on a bounded sample. Detection is then a single pass over the texts, without a shuffle.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from matchloom.llm.batches import iter_chunks, flatten_lists
from matchloom.llm.boosting import (
    Tree,
    fit_calibration,
    fit_trees,
    predict_margins,
    sigmoid,
)
from matchloom.llm.corpus import doc_id, text_or_empty
from matchloom.llm.pii_candidates import (
    PII_KINDS,
    features,
    generate_candidates,
    find_strict_matches,
)
from matchloom.llm.spans import SPAN_TYPE, SpanCoverage, Span, redacted
from matchloom.workspace import ship_library

# One in every N labelled documents is held out from tree training, for calibration and threshold selection.
HOLDOUT_INTERVAL = 4

_FINDINGS_TYPE = pa.struct(
    {"matches": pa.list_(SPAN_TYPE), "discoveries": pa.list_(SPAN_TYPE)}
)
_TRAINING_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "place": pa.int32(),
        "kind": pa.string(),
        "label": pa.bool_(),
        "row": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, the linear calibration of their margins, and per-kind probability thresholds for redaction."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return (
            sigmoid(
                self.slope * predict_margins(self.trees, feature_matrix)
                + self.intercept
            )
            if len(feature_matrix)
            else np.empty(0)
        )


def fit_pii_model(
    labelled_docs: DataFrame,
    target_precision: float = 0.97,
    max_candidates: int = 200_000,
    seed: int = 0,
) -> PiiModel:
    """Train on documents with ``text`` and ground-truth ``spans``, e.g. ``pii_examples.generate_synthetic_examples``.

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates`` are collected, from
    documents in a seeded random order. Each kind's threshold is the lowest value of at least 0.5 that reaches
    ``target_precision`` on the holdout set. Null texts and null lists are treated as empty. Raises ValueError unless
    the training and holdout sets both contain positive and negative candidates.
    """
    ship_library(labelled_docs.sparkSession)
    texts_df = labelled_docs.select(
        xxhash64(lit(seed), "text").alias("draw"),
        text_or_empty().alias("text"),
        "spans",
    )
    candidates_df = texts_df.mapInArrow(
        _build_training_rows, from_arrow_schema(_TRAINING_SCHEMA)
    )
    sample = candidates_df.orderBy("draw", "place").limit(max_candidates).toArrow()
    doc_hashes, kinds, labels = (
        sample[name].to_numpy() for name in ("draw", "kind", "label")
    )
    is_holdout = doc_hashes % HOLDOUT_INTERVAL == 0
    if len(set(zip(is_holdout, labels))) < 4:
        raise ValueError(
            "the labelled documents give too few right and wrong candidates"
        )
    feature_matrix = flatten_lists(sample["row"])[0].reshape(len(labels), -1)
    trees = fit_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    margins = predict_margins(trees, feature_matrix)
    slope, intercept = fit_calibration(margins[is_holdout], labels[is_holdout])
    probabilities = sigmoid(slope * margins + intercept)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in PII_KINDS}
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], target_precision)
        for kind, mask in holdout_masks.items()
    }
    return PiiModel(trees, slope, intercept, thresholds)


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id``, strict-format ``matches``, model-detected ``discoveries`` and ``redacted`` text for each row.

    Matches of different kinds may overlap. Among overlapping candidates the most probable is selected, and candidates
    contained in the strict matches are excluded. Null or empty text yields no spans and an empty redacted string; long
    text is scanned without truncation. Null and duplicate ids pass through. Other columns are ignored, and empty input
    produces empty output.
    """
    ship_library(docs.sparkSession)

    @arrow_udf(from_arrow_schema(pa.schema(_FINDINGS_TYPE)))
    def scan(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            [
                findings
                for chunk in chunks
                for findings in _scan_texts(chunk["text"].to_pylist(), model)
            ],
            _FINDINGS_TYPE,
        )

    scanned_df = docs.select(doc_id(), text_or_empty().alias("text")).withColumn(
        "found", scan("text")
    )
    redacted_text = redacted(col("text"), concat("found.matches", "found.discoveries"))
    return scanned_df.select("doc_id", "found.*", redacted_text.alias("redacted"))


def _scan_texts(
    texts: list[str], model: PiiModel
) -> Iterator[tuple[list[Span], list[Span]]]:
    matches = [find_strict_matches(text) for text in texts]
    candidates = [
        generate_candidates(text, strict_matches)
        for text, strict_matches in zip(texts, matches)
    ]
    feature_vectors = (
        features(text, span) for text, spans in zip(texts, candidates) for span in spans
    )
    probabilities = itertools.chain.from_iterable(
        model.probabilities(np.array(batch, float))
        for batch in itertools.batched(feature_vectors, 10_000)
    )
    for text, strict_matches, spans in zip(texts, matches, candidates):
        coverage = SpanCoverage(len(text))
        detected_spans = []
        for span, probability in sorted(
            zip(spans, probabilities), key=lambda scored_span: -scored_span[1]
        ):
            if probability >= model.thresholds[span.kind] and not coverage.overlaps(
                span
            ):
                coverage.add(span)
                detected_spans.append(span)
        yield strict_matches, sorted(detected_spans)


def _build_training_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = []
        for document in chunk.to_pylist():
            text, true_spans = document["text"], {
                Span(**span) for span in document["spans"] or ()
            }
            for index, span in enumerate(
                generate_candidates(text, find_strict_matches(text))
            ):
                feature_vector = [float(value) for value in features(text, span)]
                rows.append(
                    {
                        "draw": document["draw"],
                        "place": index,
                        "kind": span.kind,
                        "label": span in true_spans,
                        "row": feature_vector,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, _TRAINING_SCHEMA)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches ``target_precision``, or 1.0 if none does.

    Defaults to 0.5 if no candidate scores that high.
    """
    ranked_indices = np.argsort(-probabilities, kind="stable")[
        : np.count_nonzero(probabilities >= 0.5)
    ]
    meets_precision = np.cumsum(labels[ranked_indices]) >= target_precision * np.arange(
        1, len(ranked_indices) + 1
    )
    if not len(ranked_indices) or meets_precision[-1]:
        return 0.5
    return (
        float(probabilities[ranked_indices[meets_precision][-1]])
        if meets_precision.any()
        else 1.0
    )
