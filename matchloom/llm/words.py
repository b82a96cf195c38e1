"""Vectorized word splitting and word n-gram checksums."""

import string
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchloom.llm.batches import (
    build_binary_array,
    flatten_binary,
    lengths_to_parent_indices,
)

# Maps every non-alphanumeric ASCII character to a space.
_PUNCTUATION_TO_SPACE = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 32
        for byte in range(256)
    ],
    np.uint8,
)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    counts = np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[non_empty], minlength=len(texts)
    )
    return words.filter(non_empty).dictionary_encode(), counts


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace every non-alphanumeric ASCII character with a space."""
    data, offsets = flatten_binary(texts)
    return build_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(
        pa.large_string()
    )


def ngram_checksums(
    words: pa.DictionaryArray, counts: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the CRC-32 and text index of every space-joined n-gram of 1 to ``max_n`` words.

    The n-gram strings are never built. A CRC is linear in its initial value, so an n-gram's checksum is derived from
    the checksums of its (n-1)-gram prefix and its last word, and only distinct words are hashed.
    """
    vocab = words.dictionary.to_pylist()
    word_ids = words.indices.to_numpy()
    text_indices = lengths_to_parent_indices(counts)
    word_crcs = np.fromiter(map(zlib.crc32, vocab), np.uint32, len(vocab))
    lengths, table_indices = np.unique(
        pc.binary_length(words.dictionary).to_numpy(), return_inverse=True
    )
    shift_tables = np.array(
        [_crc_shift_table(length) for length in lengths.tolist()], np.uint32
    ).reshape(-1)
    space_crc = np.uint32(zlib.crc32(b" "))
    space_table = _crc_shift_table(1)
    ngram_crcs = word_crcs[word_ids]
    checksums = [ngram_crcs]
    ngram_text_indices = [text_indices]
    for offset in range(1, max_n):
        last_ids = word_ids[offset:]
        ngram_crcs = (
            _carried(
                _carried(ngram_crcs[:-1], space_table, 0) ^ space_crc,
                shift_tables,
                table_indices[last_ids],
            )
            ^ word_crcs[last_ids]
        )
        same_text = text_indices[offset:] == text_indices[: len(last_ids)]
        checksums.append(ngram_crcs[same_text])
        ngram_text_indices.append(text_indices[offset:][same_text])
    return np.concatenate(checksums), np.concatenate(ngram_text_indices)


@lru_cache(maxsize=1024)
def _crc_shift_table(length: int) -> np.ndarray:
    """Build a flattened 4 x 256 lookup table of each CRC byte's contribution to the CRC ``length`` bytes later."""
    zeros = bytes(length)
    bit_contributions = np.array(
        [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)],
        np.uint32,
    )
    byte_bits = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32)
    ) & 1
    return np.bitwise_xor.reduce(
        bit_contributions.reshape(4, 1, 8) * byte_bits, axis=2
    ).ravel()


def _carried(
    checksums: np.ndarray, shift_tables: np.ndarray, table_indices: np.ndarray | int
) -> np.ndarray:
    shifted = np.zeros_like(checksums)
    table_offsets = table_indices * 1024
    for byte in range(4):
        shifted ^= shift_tables[
            table_offsets + byte * 256 + (checksums >> 8 * byte & 255)
        ]
    return shifted
