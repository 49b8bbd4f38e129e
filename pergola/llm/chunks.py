"""Cache token ids so that each distinct word is encoded once per task.

The byte-level BPE split pattern never joins whitespace to a preceding non-whitespace character, or
punctuation to a preceding letter. Text can therefore be split at these boundaries, and each chunk
encodes to the same token ids regardless of context.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from pergola.llm.blocks import sizes_to_offsets, cut, flatten_texts, concat_ranges

# Each block is compared against the entire cache, so use larger blocks to amortise that cost.
ENCODING_BLOCK_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 24 * 2**20

_CHUNKS_PER_TEXT, _CHUNKS_PER_CALL = 64, 4096

# Final UTF-8 byte of each whitespace character; U+3000 is the highest whitespace code point.
_SPACE_ENDINGS = [
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]

# Lookup table of the byte pairs between which text can safely be split.
_MAY_CUT = np.zeros((256, 256), bool)
_MAY_CUT[np.ix_(np.setdiff1d(np.arange(256), _SPACE_ENDINGS), list(b" \n"))] = True
_MAY_CUT[np.ix_(list(ascii_letters.encode()), list(b".,;:!?"))] = True


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


class ChunkCache:
    """Caching encoder for blocks of valid UTF-8 that calls ``encode_texts`` only on cache misses.

    ``token_lengths`` holds each token's length in bytes, indexed by token id.
    """

    def __init__(
        self,
        encode_texts: Callable[[list[str]], Sequence[Sequence[int]]],
        token_lengths: Sequence[int],
    ):
        self._encode_texts = encode_texts
        self._token_bytes = np.array(token_lengths)
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._chunks.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._clear()
        data, text_offsets = flatten_texts(texts)
        is_boundary = _chunk_boundary_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        cache_indices = self._codes_of(cut(data, chunk_offsets))
        token_counts = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        return (
            ids,
            sizes_to_offsets(token_counts)[
                np.searchsorted(chunk_offsets, text_offsets)
            ],
        )

    def _codes_of(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, encoding and caching any new chunks."""
        n_cached = len(self._chunks)
        merged = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = merged.dictionary
        batch_starts = range(n_cached, len(self._chunks), _CHUNKS_PER_CALL)
        encoded_batches = [
            self._encode_chunks(self._chunks.slice(start, _CHUNKS_PER_CALL))
            for start in batch_starts
        ]
        self._ids, self._sizes = map(
            np.concatenate, zip((self._ids, self._sizes), *encoded_batches)
        )
        return merged.indices.to_numpy()[n_cached:]

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-chunk token counts. Chunks that cannot merge are concatenated to save calls."""
        data, offsets = flatten_texts(chunks)
        is_text_start = ~_chunk_boundary_mask(data)[offsets]
        is_text_start[::_CHUNKS_PER_TEXT] = True
        texts = cut(data, offsets[is_text_start]).cast(pa.large_string()).to_pylist()
        ids = np.fromiter(chain.from_iterable(self._encode_texts(texts)), np.int32)
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        ).astype(np.int32)

    def _clear(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids, self._sizes = np.empty(0, np.int32), np.empty(0, np.int32)


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _MAY_CUT.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return is_boundary
