"""Labeled text spans and redaction. Offsets are in code points, and the end offset is exclusive."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})


class Span(NamedTuple):
    start: int
    end: int
    kind: str


class SpanCoverage:
    """A mask of the characters in one text that are covered by spans.

    Query time is linear in the length of the queried span, regardless of how many spans have been added.
    """

    def __init__(self, length: int, spans: Iterable[Span] = ()):
        self._covered = bytearray(length)
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self._covered[span.start : span.end] = b"\x01" * (span.end - span.start)

    def contains(self, span: Span) -> bool:
        return self._covered.find(0, span.start, span.end) < 0

    def overlaps(self, span: Span) -> bool:
        return self._covered.find(1, span.start, span.end) >= 0

    def is_cut_by(self, span: Span) -> bool:
        return any(
            self._covered[boundary - 1 : boundary + 1] == b"\x01\x01"
            for boundary in (span.start, span.end)
        )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``<kind>``.

    Overlapping spans are merged under the label of the first. Null text stays null.
    """

    def redact(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @arrow_udf("string")
    def redact_all(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and redact(text, spans or []) for text, spans in rows], pa.string()
        )

    return redact_all(text, spans)
