"""Array utilities for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Maximum bytes of text a task processes at a time. A larger document gets its own block.
BLOCK_BYTES = 2 * 2**20


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty blocks with about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        _, offsets = flatten_texts(batch["text"])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, on which ``bytes.split()`` matches exactly the word separators."""
    return texts.cast(pa.large_binary()).to_pylist()


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying it."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the byte strings ``data[start:end]``. Ranges may overlap."""
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space or 0x09 to 0x0D)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordSpans:
    """Word spans in a block. A word is a maximal run of ``word_mask`` bytes within one text.

    ``starts`` and ``ends`` are byte offsets, ``row`` is each word's row index, ``bounds`` holds the number of
    words before each text, and ``codes`` index into ``vocabulary``, the block's distinct words.
    """

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ):
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[text_offsets] = False
        self.starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        self.ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.row = segment_ids(np.diff(self.bounds))
        encoded = cut(
            data[word_mask], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of n contiguous segments to n + 1 offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_columns(*columns: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten list columns of the same shape, returning each element's row index and then each column's values."""
    row_indices = segment_ids(columns[0].value_lengths().fill_null(0).to_numpy())
    return row_indices, *(
        column.flatten().to_numpy().astype(np.int64) for column in columns
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
