"""Tokenizers whose tokens map to bytes of the input text: byte-level BPE files and SentencePiece models."""

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from trendspark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from trendspark.llm.tokenizing import CACHE_BYTES, CachingEncoder

_SPACE_MARKER = "▁"
# Bytes that byte-level vocabularies map to themselves. The rest map to consecutive code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Serialized protobuf that disables add_dummy_prefix when appended to a SentencePiece model.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_NORMALIZATION_PROBE = " A  é\tﬁ \n "


class Vocabulary:
    """A vocabulary loaded from a SentencePiece ``.model`` file or a byte-level ``tokenizers`` file.

    It is serialized with the file's contents and builds its tokenizer lazily on first use. Special token
    strings are encoded as plain text.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._has_pieces = path.endswith(".model")
        if self._has_pieces:
            token_bytes = _piece_bytes(_processor(self._content))
        else:
            token_bytes = _entry_bytes(json.loads(self._content)["model"]["vocab"])
        self._spellings = pa.array(token_bytes, pa.binary())
        self.lengths = np.array([len(token) for token in token_bytes], np.int64)
        self.id_type = np.dtype("<u2" if len(token_bytes) <= 1 << 16 else "<i4")
        self._encoder: CachingEncoder | None = None

    def __len__(self) -> int:
        return len(self.lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-null texts, returning token ids, per-text offsets and whether each text round-trips exactly."""
        self._encoder = self._encoder or self._new_encoder()
        ids, offsets = self._encoder.encode(texts)
        decoded_bytes, byte_offsets = get_bytes_and_offsets(self._spellings.take(ids))
        is_lossless = pc.equal(
            to_binary_array(decoded_bytes, byte_offsets[offsets]),
            texts.cast(pa.binary()),
        )
        return ids, offsets, is_lossless.to_numpy(zero_copy_only=False)

    def _new_encoder(self) -> CachingEncoder:
        if self._has_pieces:
            return _SentencePieceEncoder(
                _processor(self._content), self._spellings, self.id_type
            )
        return CachingEncoder(
            json.dumps(json.loads(self._content) | {"added_tokens": []})
        )


class _SentencePieceEncoder(CachingEncoder):
    """A caching SentencePiece encoder. Texts are split between bytes that are never adjacent within a piece."""

    def __init__(
        self,
        processor: SentencePieceProcessor,
        token_bytes: pa.Array,
        id_type: np.dtype,
    ):
        data, offsets = get_bytes_and_offsets(token_bytes)
        in_same_token = ~np.isin(np.arange(1, len(data)), offsets)
        separable = np.ones((256, 256), bool)
        separable[data[:-1][in_same_token], data[1:][in_same_token]] = False
        separable[:, 0x80:0xC0] = False
        self._separable = separable.ravel()
        self._processor = processor
        self._id_type = id_type
        self._memo_bytes = CACHE_BYTES
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, bounds, pa.string()).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(bounds, text_offsets)
        ].astype(np.int64)

    def _encode_each(self, fragments: pa.Array) -> pa.ListArray:
        ids = self._processor.encode(
            fragments.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64, len(ids))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), self._id_type, offsets[-1])
        )


def _processor(model_bytes: bytes) -> SentencePieceProcessor:
    processor = SentencePieceProcessor(model_proto=model_bytes + _NO_DUMMY_PREFIX)
    if (
        processor.normalize(_NORMALIZATION_PROBE).replace(_SPACE_MARKER, " ")
        != _NORMALIZATION_PROBE
    ):
        raise ValueError(
            "this model normalizes text, so its pieces do not stand for the text's bytes"
        )
    return processor


def _piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    ids = list(range(processor.get_piece_size()))
    pieces = zip(processor.id_to_piece(ids), processor.is_byte(ids))
    return [
        (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for piece, is_byte in pieces
    ]


def _entry_bytes(token_to_id: dict[str, int]) -> list[bytes]:
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256)
    )
    token_bytes = [b""] * (max(token_to_id.values()) + 1)
    try:
        for token, token_id in token_to_id.items():
            token_bytes[token_id] = token.translate(code_point_to_byte).encode(
                "latin-1"
            )
    except UnicodeEncodeError as error:
        raise ValueError("this vocabulary is not byte-level") from error
    return token_bytes
