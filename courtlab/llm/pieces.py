"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding."""

import os
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from courtlab.llm.batches import (
    add_columns,
    broadcast_model,
    to_byte_buffer,
    to_bytes_list,
    to_string_list,
)
from courtlab.llm.merges import MERGED_AWAY, UNKNOWN, MergeTable

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\u2581"

# Small slices keep the merge queue in the CPU cache.
_SLICE_BYTES = 2**17
_KEY_STEP = 0x9E3779B97F4A7C15


class Vocabulary:
    """The vocabulary of a BPE model with byte fallback, loaded from ``TOKENIZER_DIR`` by default.

    Text is not normalised, because normalisation is irreversible.
    """

    def __init__(self, model_file: str | None = None):
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = SentencePieceProcessor(model_file=model_file)
        self._byte_ids = np.full(256, UNKNOWN, np.int32)
        ids, scores, piece_bytes = {}, {}, []
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                piece_bytes.append(bytes([int(piece.strip("<>"), 16)]))
                self._byte_ids[piece_bytes[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes.append(b"")
            else:
                piece_bytes.append(piece.encode())
                ids[piece], scores[piece] = piece_id, model.get_score(piece_id)
        if (self._byte_ids == UNKNOWN).any():
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )

        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._prefix = " " if model.normalize("a").startswith(SPACE_MARKER) else ""
        self._merges = MergeTable(ids, scores)
        self._character_ids = np.full(sys.maxunicode + 1, UNKNOWN, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, ids):
            self._character_ids[ord(piece)] = ids[piece]

    def encode(self, texts: list[str], keys: list[int], dropout: float) -> pa.ListArray:
        """Encode texts as piece ids. Dropout hashes the text's key, merge position and piece."""
        texts = [text and self._prefix + text for text in texts]
        if max(map(len, texts), default=0) <= _SLICE_BYTES:
            return self._encode_together(texts, keys, dropout)
        pairs = zip(texts, keys, strict=True)
        return pa.array(
            [self._encode_in_parts(text, key, dropout) for text, key in pairs]
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of piece ids to text."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        data, offsets = to_byte_buffer(self._spellings.take(valid_ids))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = (
            part.tobytes() for part in np.split(data, offsets[np.cumsum(lengths[:-1])])
        )
        return [
            text.decode(errors="replace").removeprefix(self._prefix) for text in texts
        ]

    def _encode_in_parts(self, text: str, key: int, dropout: float) -> np.ndarray:
        """Encode a long text in chunks to bound memory, splitting where no merge can cross."""
        splits = [0]
        while (split := splits[-1] + _SLICE_BYTES) < len(text):
            while split < len(text) and self._can_join(text[split - 1 : split + 1]):
                split += 1
            splits.append(split)
        chunks = [
            self._encode_together(
                [text[start:stop]], [(key + start * _KEY_STEP) % 2**64], dropout
            )
            for start, stop in pairwise([*splits, len(text)])
        ]
        return pa.concat_arrays(chunks).values.to_numpy()

    def _can_join(self, characters: str) -> bool:
        return self._merges.can_join(
            *(self._character_ids.item(ord(char)) for char in characters)
        )

    def _encode_together(
        self, texts: list[str], keys: list[int], dropout: float
    ) -> pa.ListArray:
        joined = "".join(texts)
        lengths = [len(text) for text in texts]
        starts = np.cumsum([0, *lengths])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        symbols = self._character_ids[code_points].astype(np.int64)
        base_keys = (
            np.array(keys, np.uint64) - starts[:-1].astype(np.uint64) * _KEY_STEP
        )
        char_keys = (
            np.repeat(base_keys, lengths)
            + np.arange(len(joined), dtype=np.uint64) * _KEY_STEP
        )
        if joined:
            self._merges.apply(symbols, char_keys, starts, dropout)

        # Allocate one id per byte, so out-of-vocabulary characters can use byte fallback in place.
        data = np.frombuffer(joined.encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ids = np.full(len(data), MERGED_AWAY, np.int32)
        ids[char_offsets[:-1]] = symbols
        fallback_idx = np.flatnonzero(
            np.repeat(symbols == UNKNOWN, np.diff(char_offsets))
        )
        ids[fallback_idx] = self._byte_ids[data[fallback_idx]]
        piece_starts = np.flatnonzero(ids != MERGED_AWAY)
        offsets = np.searchsorted(piece_starts, char_offsets[starts]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[piece_starts])


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 42,
    key_col: str = "doc_id",
) -> DataFrame:
    """Tokenise ``text`` into ``piece_ids``, skipping each merge with probability ``dropout``.

    Dropout depends only on ``seed``, the ``key_col`` value and the text, so task retries are
    deterministic, and a new seed gives a new segmentation for the next epoch. Without dropout the
    output matches SentencePiece, except that a literal U+2581 uses byte fallback so that decoding
    preserves it. ``round_trip`` records whether the ids decoded back to the original text.

    Null text gives null ids, empty text gives an empty array, and long text is not truncated. Null
    keys are valid, and duplicate rows get identical ids. Empty input gives empty output. Input
    columns are preserved unless they share a name with the two added columns.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list:
        hashes = [
            xxh64_intdigest(repr((seed, value)).encode()) for value in keys.to_pylist()
        ]
        ids = broadcast_vocab.value.encode(to_string_list(texts), hashes, dropout)
        pairs = zip(
            broadcast_vocab.value.decode(ids), to_bytes_list(texts), strict=True
        )
        return [
            pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null()),
            [decoded.encode() == original for decoded, original in pairs],
        ]

    added_schema = "piece_ids array<int>, round_trip boolean"
    return add_columns(
        docs, ["text", key_col], added_schema, encode_batch, _SLICE_BYTES
    )


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column.

    A null array gives null text. Control pieces and null or out-of-range ids are skipped; invalid
    UTF-8 becomes U+FFFD. Input columns are preserved, except that ``decoded`` is overwritten.
    """
    broadcast_vocab = broadcast_model(encoded.sparkSession, vocabulary)

    def decode_batch(id_lists: pa.Array) -> list:
        texts = zip(
            broadcast_vocab.value.decode(id_lists),
            id_lists.is_valid().to_pylist(),
            strict=True,
        )
        return [[text if is_valid else None for text, is_valid in texts]]

    return add_columns(
        encoded, ["piece_ids"], "decoded string", decode_batch, _SLICE_BYTES
    )
