"""Encode texts as sorted sets of hashed word shingles."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# A shingle ID packs a 6-bit inverted length above a 56-bit hash, so that long shingles, which tend to be the rare
# ones, sort first.
HASH_BITS = 56
MAX_LENGTH = 63
SHINGLE_LIMIT = (MAX_LENGTH + 1) << HASH_BITS


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle IDs in one flat array, and the number of shingles per text.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle, and a text with
    no words yields none.
    """
    hashes, lengths, word_counts = _words(texts)
    # Pad each text with empty words so that shingles never cross into the next text.
    positions = np.arange(len(hashes)) + lengths_to_parent_indices(word_counts) * (
        width - 1
    )
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    padded_lengths = np.zeros(offsets[-1] + width, np.int64)
    padded_hashes[positions], padded_lengths[positions] = hashes, lengths
    word_slices = [slice(shift, shift + offsets[-1]) for shift in range(width)]
    shingle_hashes = sum(
        padded_hashes[s] * np.uint64(xxhash.xxh3_64_intdigest(b"", s.start) | 1)
        for s in word_slices
    )
    inverted_lengths = MAX_LENGTH - np.minimum(
        sum(padded_lengths[s] for s in word_slices), MAX_LENGTH
    )
    shingle_ids = (inverted_lengths << HASH_BITS) | (
        shingle_hashes >> (64 - HASH_BITS)
    ).view(np.int64)
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return _deduplicate_segments(
        sort_segments(shingle_ids[concat_ranges(offsets[:-1], sizes)], sizes), sizes
    )


def sort_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sort each consecutive segment of ``values`` in place, with segment lengths given by ``sizes``."""
    for start, end in itertools.pairwise(lengths_to_offsets(sizes).tolist()):
        values[start:end].sort()
    return values


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the hash and byte length of every word, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_ids = words.indices.to_numpy()
    lengths = pc.binary_length(words.dictionary).to_numpy()[word_ids]
    is_nonempty = lengths > 0
    word_counts = np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty], minlength=len(texts)
    )
    return hashes[word_ids[is_nonempty]], lengths[is_nonempty], word_counts


def _deduplicate_segments(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    segment_ids = lengths_to_parent_indices(sizes)
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (segment_ids[1:] != segment_ids[:-1])
    return values[is_first], np.bincount(segment_ids[is_first], minlength=len(sizes))
