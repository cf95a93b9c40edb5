"""Encode text to token ids with a `tokenizers` file, caching the ids of repeated words."""

from __future__ import annotations

import os
import pickle
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from icelane.llm.shared.arrays import from_binary, lengths_to_offsets, to_binary

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

SLICE_BYTES = 4 << 20
MAX_CACHED_PIECES = 500_000
PIECES_PER_CALL = 256

# UTF-8 lead bytes that cannot start whitespace. The four excluded bytes can start non-ASCII spaces.
_BEGINS_WORD = np.arange(256) > ord(" ")
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_FOLLOWS_WORD = np.isin(np.arange(256), list(b".,;:!?\n"))

# UTF-8 lead byte of the Latin-1 accented letters. The multiplication and division signs share it.
_ACCENTED_LEAD_BYTE = 0xC3
_MATH_SIGN_TRAIL_BYTES = (0x97, 0xB7)

# Sample text used to detect whether a tokenizer produces tokens that span a split point.
_PROBE_TEXT = (
    "It's one of the  things,\n \tin a list: 12 345 6. 'll été, \u00a0 Да ... <b> x\n\n y "
    "e.g., Mr. Smith; etc. why?! the end.\nno\nmore "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 byte offsets of a space before a word, or punctuation or a newline after one."""
    is_split = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_split[space_indices] = _BEGINS_WORD[data[space_indices + 1]]
    punct_indices = np.flatnonzero(_FOLLOWS_WORD[data[2:]]) + 2
    after_accent = (data[punct_indices - 2] == _ACCENTED_LEAD_BYTE) & ~np.isin(
        data[punct_indices - 1], _MATH_SIGN_TRAIL_BYTES
    )
    is_split[punct_indices] = _IS_LETTER[data[punct_indices - 1]] | after_accent
    return is_split


class Encoder:
    """Caching encoder whose ids exactly match tokenizing whole texts without adding special tokens.

    Texts are split into pieces at the word boundaries common tokenizers use (see
    `_split_point_mask`). Only uncached pieces are tokenized, which is several times faster. If the
    tokenizer does not split at those boundaries, the encoder falls back to whole texts. Special
    token strings in the input are treated as plain text.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _cuts_before_words(self) -> bool:
        return (
            self._by_pieces(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._encode(_PROBE_TEXT).ids
        )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending `end_id` to each. Return flat ids and per-text offsets."""
        ids, offsets = (
            self._by_pieces(texts) if self._cuts_before_words else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(
            [self._encode(text).ids for text in _decode_utf8(texts)], self._ids.type
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts, np.uint8)
        is_split = _split_point_mask(data)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)

        # Prepend the cached pieces so their dictionary codes match their cache indices; new ones follow.
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, to_binary(data, split_points)]
        ).dictionary_encode()
        id_lookup = pa.concat_arrays(
            [self._ids, self._encode_pieces(dict_encoded.dictionary[num_cached:])]
        )
        self._pieces, self._ids = (
            dict_encoded.dictionary[:MAX_CACHED_PIECES],
            id_lookup[:MAX_CACHED_PIECES],
        )

        ids = id_lookup.take(dict_encoded.indices[num_cached:])
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)]
        return ids.flatten().to_numpy(), offsets.astype(np.int64)

    def _encode_pieces(self, raw_pieces: pa.Array) -> pa.Array:
        """Return each piece's ids. Pieces starting at a split point are batched to cut call overhead."""
        pieces = _decode_utf8(raw_pieces)
        data, offsets = from_binary(raw_pieces, np.uint8)
        is_batch_start = ~_split_point_mask(data)[offsets[:-1]] | (
            np.diff(offsets) == 1
        )
        is_batch_start[::PIECES_PER_CALL] = True
        batch_bounds = [*np.flatnonzero(is_batch_start).tolist(), len(pieces)]
        char_offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )

        ids, id_offsets = [], [np.zeros(1, np.int64)]
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            encoding = self._encode("".join(pieces[start:end]))
            token_starts = [span[0] for span in encoding.offsets]
            piece_ends = char_offsets[start + 1 : end + 1] - char_offsets[start]
            id_offsets.append(len(ids) + np.searchsorted(token_starts, piece_ends))
            ids += encoding.ids
        return pa.ListArray.from_arrays(
            np.concatenate(id_offsets), np.array(ids, np.uint32)
        )


def _decode_utf8(values: pa.Array) -> list[str]:
    raw_values = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in raw_values]


def load_encoder(path: str) -> Encoder:
    return Encoder(Path(path).read_text(encoding="utf-8"))


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast the encoder for a tokenizer file. Each worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(load_encoder(path)))


class _PickleByValue:
    """Broadcast wrapper that serializes an object with its code, which standard pickle omits."""

    def __init__(self, value: object):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._payload,)
