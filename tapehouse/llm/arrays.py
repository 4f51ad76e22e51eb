"""Vectorised helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.functions.evaluation import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough for one slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 20

# SplitMix64 constants.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


class WordSpans(NamedTuple):
    """Word offsets and lengths in a shared byte buffer, with the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        for row_slice in chunk_slices(lengths + 1, target_bytes):
            yield batch[row_slice]


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices of ``sizes`` that each sum to about ``target_size`` or hold one larger item."""
    boundaries = np.flatnonzero(
        np.diff(run_offsets(sizes) // target_size, prepend=-1)
    ).tolist()
    return map(slice, boundaries, [*boundaries[1:], len(sizes)])


def run_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, i.e. the exclusive prefix sum of ``run_lengths``."""
    return np.cumsum(run_lengths) - run_lengths


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(run_lengths.sum()) - np.repeat(
        run_offsets(run_lengths), run_lengths
    )


def run_indices(run_lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> WordSpans:
    """Tokenize ``texts`` on ASCII whitespace. Null texts produce no words."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, data_buffer = delimited.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(delimited) + 1)
    # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
    data = np.concatenate(
        [np.frombuffer(data_buffer, np.uint8, offsets[-1]), np.full(8, 32, np.uint8)]
    )
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = np.ascontiguousarray(boundaries[::2])
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, reading them in 8-byte blocks."""
    blocks = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    hashes = mix_hash(
        blocks[words.starts] & _LOW_BYTE_MASKS[np.minimum(words.lengths, 8)]
    )
    long_word_idx = np.flatnonzero(words.lengths > 8)
    if len(long_word_idx):
        tail_counts = (words.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * positions_in_runs(tail_counts) + 8
        tail_blocks = (
            blocks[words.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(words.lengths[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix_hash(tail_blocks + offsets.view(np.uint64) * _HASH_INCREMENT),
            run_offsets(tail_counts),
        )
    hashes += words.lengths.view(np.uint64)
    return hashes


def chain(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element."""
    return mix_hash(prefix_hashes * _HASH_INCREMENT + next_hashes)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values
