"""Load a byte-level BPE tokenizer file for encoding and decoding Arrow batches."""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tablewright.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
)
from tablewright.llm.transducer import MergeTransducer

# Split patterns for the byte-level pre-tokenizer and for vocabularies with an end-of-word suffix.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Vocabulary files represent printable bytes as themselves and the others as U+0100 and onwards.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Lead bytes at or above this value start characters beyond the Latin blocks.
_NON_LATIN_LEAD_BYTE = 0xC9
_PIECE_BATCH_SIZE = 2**14


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Byte-level BPE from a ``tokenizers`` JSON file, with or without an end-of-word suffix.

    Output matches the ``tokenizers`` library without added special tokens, truncation or padding.
    The file is read on the driver and its contents are serialized with the tasks. ``version``
    combines the file stem and a content hash.
    """

    def __init__(self, path: str) -> None:
        content = Path(path).read_bytes()
        spec = json.loads(content)
        self.version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        self._words = _PreTokenizer(spec)
        token_to_id = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        merges = spec["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self.transducer = MergeTransducer(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            [token_to_id[char] for char in alphabet],
            [token_to_id[char + suffix] for char in alphabet],
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # Without a decoder, decoding joins the raw token strings with spaces.
        self._spaced = spec["decoder"] is None
        token_bytes = [b""] * (max((token_to_id | self._special).values()) + 1)
        for token, token_id in (token_to_id | self._special).items():
            token_bytes[token_id] = (
                f" {token}".encode() if self._spaced else _token_to_bytes(token)
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null.

        Whitespace-delimited pieces are deduplicated, so each is encoded only once.
        """
        data, offsets = from_binary_array(texts)
        split_points = _find_safe_split_points(data, offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        starts = range(0, max(len(pieces.dictionary), 1), _PIECE_BATCH_SIZE)
        batches = [
            self._encode_pieces(pieces.dictionary.slice(start, _PIECE_BATCH_SIZE))
            for start in starts
        ]
        ids, id_offsets = from_list_array(
            pa.concat_arrays(batches).take(pieces.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(split_points, offsets)])

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Incrementally decode a stream of ids, yielding the complete characters after each chunk.

        The state between chunks is an incomplete character of at most three bytes. Invalid UTF-8
        is replaced with U+FFFD, and unknown ids are skipped.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        strip_leading_space = self._spaced
        for ids in chunks:
            valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
            chunk_bytes = self._spellings.take(valid_ids).buffers()[2].to_pybytes()
            yield decoder.decode(chunk_bytes[strip_leading_space:])
            strip_leading_space = strip_leading_space and not chunk_bytes
        yield decoder.decode(b"", final=True)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        piece_words = self._words.split(pieces)
        words = pa.array(
            list(chain.from_iterable(piece_words)), pa.binary()
        ).dictionary_encode()
        merged = to_list_array(
            *self.transducer.run(*from_binary_array(words.dictionary))
        )
        rows = np.arange(len(merged))
        for i, token in enumerate(self._special):
            if (
                row := words.dictionary.index(_encode_special_token(token)).as_py()
            ) >= 0:
                rows[row] = len(merged) + i
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], merged.type
        )
        encoded_words = pa.concat_arrays([merged, special_ids]).take(
            rows[words.indices.to_numpy()]
        )
        ids, offsets = from_list_array(encoded_words)
        return to_list_array(
            ids, offsets[lengths_to_offsets(list(map(len, piece_words)))]
        )


class _PreTokenizer:
    """Normalizes text and splits it into special tokens and words. Merges never cross words.

    Latin text is handled the same in every Unicode version, so it is split here. Other text falls
    back to the file's own normalizer and pre-tokenizer, whose character tables are authoritative.
    """

    def __init__(self, spec: dict) -> None:
        self._lowercase = _is_word_bpe(spec)
        self._pattern = regex.compile(
            _WORD_SPLIT_PATTERN if self._lowercase else _BYTE_LEVEL_SPLIT_PATTERN
        )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._unusual = np.arange(256) >= _NON_LATIN_LEAD_BYTE
        self._unusual[[token.encode()[0] for token in special_tokens]] = True
        fallback_spec = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(fallback_spec))

    def split(self, pieces: pa.Array) -> list[list[str | bytes]]:
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        normalized = map(str.lower, texts) if self._lowercase else texts
        words = list(map(self._pattern.findall, normalized))
        data, offsets = from_binary_array(pieces)
        fallback_rows = (
            np.searchsorted(offsets, np.flatnonzero(self._unusual[data]), "right") - 1
        )
        for row in set(fallback_rows.tolist()):
            words[row] = list(self._split_any(texts[row]))
        return words

    def _split_any(self, text: str) -> Iterator[bytes]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                yield _encode_special_token(part)
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                yield from (
                    _token_to_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )


def _is_word_bpe(spec: dict) -> bool:
    """Return True for lowercased word BPE and False for plain byte-level BPE; otherwise raise."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_byte_level = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and last_step.get("type")
        == (spec["decoder"] or last_step).get("type")
        == "ByteLevel"
        and not last_step["add_prefix_space"]
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        and not any(
            regex.search(r"\s", token["content"]) for token in spec["added_tokens"]
        )
    )
    if (
        is_byte_level
        and last_step["use_regex"]
        and not split_steps
        and not spec["normalizer"]
    ):
        return False
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
    }
    is_lowercased = (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
    if (
        is_byte_level
        and not last_step["use_regex"]
        and split_steps == [word_split | {"invert": True}]
        and is_lowercased
    ):
        return True
    raise ValueError(
        "Only byte-level BPE, plain or with lower-cased words, is supported."
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets no word spans: text boundaries, and spaces or newlines after visible text."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_visible = data > 32
    for byte in _UNICODE_SPACE_BYTES:
        is_visible[1:] &= data[:-1] != byte
    is_split_point[1:-1] = is_visible[:-1] & ((data[1:] == 32) | (data[1:] == 10))
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


def _encode_special_token(special_token: str) -> bytes:
    """Prefix the token with an invalid UTF-8 byte so that it cannot collide with a word."""
    return b"\xff" + special_token.encode()


def _token_to_bytes(token: str) -> bytes:
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return token.encode()
