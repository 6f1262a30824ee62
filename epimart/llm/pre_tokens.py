"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

A pre-token is a run of letters, numbers, whitespace or other characters, except that

* the last whitespace character before non-whitespace is split off and, if it is a space, becomes a
  prefix of the next pre-token;
* an apostrophe at the start of a pre-token forms one pre-token with an English contraction suffix;
* a special token is a single pre-token, and no rule applies across its boundaries.
"""

import re

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from epimart.llm.words import sizes_to_offsets

_CONTRACTION_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)


class PreTokenizer:
    """Splits text at the same boundaries as the tokenizer with the given JSON config."""

    def __init__(self, config: dict):
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_supported = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_supported
        ):
            raise ValueError(
                "the tokenizer must be byte-level, without normalizer or added space"
            )
        if any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ):
            raise ValueError(
                "special tokens that depend on their neighbours aren't supported"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._known_kinds = np.zeros(0, np.int8)

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens. Texts must not be null."""
        strings = texts.to_pylist()
        joined = "".join(strings)
        text_offsets = sizes_to_offsets([len(text) for text in strings])
        special_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(strings, text_offsets[:-1].tolist(), strict=True)
            for match in self._specials.finditer(text)
        ]
        is_hard_boundary = np.zeros(len(joined) + 1, np.bool_)
        is_hard_boundary[text_offsets] = is_hard_boundary[
            np.array(special_spans, np.int64)
        ] = True

        code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
        is_boundary = _find_boundaries(
            code_points, self._kinds(code_points), is_hard_boundary
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        list_offsets = np.searchsorted(boundaries, text_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, _split_at_boundaries(joined, boundaries)
        )

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        n_missing = max(code_points.max(initial=0) + 1 - len(self._known_kinds), 0)
        cache = self._known_kinds = np.pad(self._known_kinds, (0, n_missing))
        for code_point in np.unique(code_points[cache.take(code_points) == _UNSEEN]):
            cache[code_point] = _classify_character(chr(code_point))
        return cache.take(code_points)


def _classify_character(character: str) -> int:
    """Classify a character by probing ``tokenizers``, so the result matches its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, probe in ((_LETTER, "a"), (_NUMBER, "1"), (_SPACE, "\t")):
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return char_class
    return _OTHER


def _find_boundaries(
    code_points: np.ndarray, classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts. It includes every hard boundary, even the end of the input."""
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    last_spaces = np.flatnonzero(
        (classes == _SPACE) & is_boundary[1:] & ~is_hard_boundary[1:]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTION_ENDINGS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _split_at_boundaries(text: str, boundaries: np.ndarray) -> pa.Array:
    """Split the text at the given code point offsets, returning views of its UTF-8 bytes."""
    data = text.encode() + b"\0"
    character_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    byte_offsets = character_starts[boundaries].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
