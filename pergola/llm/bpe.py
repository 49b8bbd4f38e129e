"""Byte-level BPE using a sentencepiece model serialised directly from a rank file.

sentencepiece merges the adjacent pair whose concatenation has the highest score, while byte-level BPE
merges the one with the lowest rank. With one character per byte, a score of ``-rank`` and no
normalisation, the two algorithms are equivalent. No training or shuffle is required.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pergola.llm.blocks import blocks, to_list_array
from pergola.llm.chunks import ENCODING_BLOCK_BYTES, ChunkCache
from pergola.llm.corpus import select_valid_utf8_texts
from pergola.runtime import ensure_min_partitions

# Pre-tokenizer pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b, which has no special meaning in sentencepiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Enum values from sentencepiece's public model schema.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2

# Scores are 32-bit floats, which represent integers exactly up to this limit.
_MAX_TOKENS = 2**24


@dataclass(frozen=True)
class BpeModel:
    """A serialised sentencepiece model whose piece ids are the vocabulary's ranks."""

    proto: bytes

    @classmethod
    def from_rank_file(cls, path: str | Path) -> BpeModel:
        """Build a model from a file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> BpeModel:
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or len(ranks) > _MAX_TOKENS
        ):
            raise ValueError(
                f"Ranks must count from 0 without gaps, up to at most {_MAX_TOKENS}."
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        pieces = [
            _encode_protobuf_message(
                {1: _token_to_piece(token).encode(), 2: float(-rank), 3: _NORMAL_PIECE}
            )
            for rank, token in enumerate(sorted(ranks, key=ranks.get))
        ]
        pieces.append(
            _encode_protobuf_message({1: b"<unk>", 2: 0.0, 3: _UNKNOWN_PIECE})
        )
        trainer_spec = _encode_protobuf_message({3: _BPE_MODEL, 4: len(pieces)})
        # Disable the dummy prefix, whitespace collapsing and whitespace escaping.
        normalizer_spec = _encode_protobuf_message({1: b"identity", 3: 0, 4: 0, 5: 0})
        return cls(
            b"".join(_encode_protobuf_message({1: piece}) for piece in pieces)
            + _encode_protobuf_message({2: trainer_spec, 3: normalizer_spec})
        )

    def tokens(self) -> pa.Array:
        """Return each token's bytes, indexed by id, by inverting the byte-to-character mapping."""
        return pa.array(
            [
                piece.translate(_CHAR_TO_BYTE).encode("latin-1")
                for piece in _list_pieces(self._load())
            ]
        )

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a function that encodes a batch of texts as token ids."""
        # This splitter matches tiktoken's letter and digit classes; the regex package uses a newer Unicode version.
        processor = self._load()
        pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        # A pre-token in the vocabulary is encoded as a single token, even if no merge sequence produces it.
        piece_to_ids = {
            piece: [rank] for rank, piece in enumerate(_list_pieces(processor))
        }

        def encode_texts(texts: list[str]) -> list[list[int]]:
            pre_tokens = [pre_tokenize(text) for text in texts]
            pieces = [
                _token_to_piece(pre_token.encode())
                for pre_token, _ in chain.from_iterable(pre_tokens)
            ]
            ids = map(piece_to_ids.get, pieces, processor.encode(pieces, num_threads=1))
            return [
                list(chain.from_iterable(islice(ids, len(text_pre_tokens))))
                for text_pre_tokens in pre_tokens
            ]

        return encode_texts

    def _load(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)


def encode_documents(
    documents_df: DataFrame, model: BpeModel, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's text, without special tokens.

    ``with_decoded`` adds a binary ``decoded`` column, computed in the same task, for round-trip validation.
    Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. The model (about 1 MB) is broadcast.
    Duplicate rows and rows with a null id each produce a result.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    broadcast_proto = documents_df.sparkSession.sparkContext.broadcast(model.proto)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = BpeModel(broadcast_proto.value)
        tokens = local_model.tokens()
        cache = ChunkCache(local_model.encoder(), pc.binary_length(tokens).to_numpy())
        for block in blocks(batches, ENCODING_BLOCK_BYTES):
            encoded = pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": to_list_array(*cache.encode(block["text"])),
                }
            )
            yield (
                encoded.append_column(
                    "decoded", _decode_id_lists(tokens, encoded["ids"])
                )
                if with_decoded
                else encoded
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return ensure_min_partitions(select_valid_utf8_texts(documents_df)).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, model: BpeModel) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes, null if ``ids`` is or contains null. Unknown ids raise an error."""
    broadcast_proto = encoded_df.sparkSession.sparkContext.broadcast(model.proto)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = BpeModel(broadcast_proto.value).tokens()
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_id_lists(tokens, batch["ids"]),
                }
            )

    return encoded_df.selectExpr("CAST(doc_id AS long)", "ids").mapInArrow(
        decode_batches, "doc_id long, decoded binary"
    )


def _decode_id_lists(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    token_lists = pa.ListArray.from_arrays(
        offsets, tokens.take(id_lists.flatten()), mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, pa.scalar(b""))


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _list_pieces(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Serialise fields, keyed by field number, to the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
