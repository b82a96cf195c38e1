"""Batch tokenization that encodes each distinct word only once."""

import itertools
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchloom.llm.batches import build_binary_array, flatten_binary

TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-worker cache limits on word count and word length; about 100 MB for typical text.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48

# Punctuation that is encoded separately from the preceding word.
PUNCTUATION_MARKS = ",.:;!?"

# Latin, Greek and Cyrillic letters with an optional leading space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_CODEPOINT = dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], itertools.count(0x100))
)


class CachedWordEncoder:
    """A caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries, so a text's ids are the concatenated ids of its words, each
    including its leading whitespace. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = _supports_word_splitting(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_word_end_offsets(data)] = is_boundary[
                _punctuation_after_letters(data)
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(data, boundaries).dictionary_encode()
        get_cached = self._known.get
        encoded_words = [
            get_cached(word) or self._learn(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_bytes, byte_offsets = flatten_binary(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            byte_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._by_word and _PLAIN_WORD.fullmatch(text):
            token_ids = [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self._known) >= MAX_CACHED_WORDS:
                # Evict the newest entries, since words seen first tend to be the most frequent.
                for _ in range(MAX_CACHED_WORDS // 4):
                    self._known.popitem()
            self._known[word] = packed_ids
        return packed_ids


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> CachedWordEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return CachedWordEncoder(definition)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            not token.rstrip
            and re.fullmatch(rf"<[^\s{PUNCTUATION_MARKS}]+>", token.content)
            for token in added_tokens
        )
    )


def _word_end_offsets(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that are guaranteed to follow a non-whitespace character.

    In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1, E2 or E3.
    """
    offsets = np.flatnonzero((data == 0x20) | (data == 0x0A))
    offsets = offsets[offsets >= 3]
    lead_bytes = data[offsets - 3]
    return offsets[
        (data[offsets - 1] > 0x20)
        & (data[offsets - 2] != 0xC2)
        & ((lead_bytes < 0xE1) | (lead_bytes > 0xE3))
    ]


def _punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    offsets = (
        np.flatnonzero(
            np.logical_or.reduce(
                [data[1:] == mark for mark in PUNCTUATION_MARKS.encode()]
            )
        )
        + 1
    )
    prev_lower = data[offsets - 1] | 0x20
    return offsets[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
