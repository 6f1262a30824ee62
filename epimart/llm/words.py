"""Vectorized word tokenization of Arrow text batches, using NumPy on their UTF-8 bytes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Keep chunks small enough that their working arrays roughly fit in the CPU cache.
_MAX_CHUNK_BYTES = 1 << 19
_MAX_CHUNK_TEXTS = 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Group 1 matches a character from a script without spaces; the rest matches non-ASCII punctuation.
_UNICODE_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
)


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps matching bytes to 1 and all others to 0."""
    return bytes(predicate(bytes([value])) for value in range(256))


_NOT_SPACE = byte_class(lambda byte: not byte.isspace())
_LETTER_OR_DIGIT = byte_class(lambda byte: byte.isalnum() or not byte.isascii())
WORD_CHARACTER = byte_class(
    lambda byte: not byte.isspace() and not b"\x80" <= byte <= b"\xbf"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Runs(NamedTuple):
    """A ragged array with one row per text, stored as flat ``values`` and offsets (``bounds``)."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def places(self) -> np.ndarray:
        """Return each value's position within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes())

    def sums(self) -> np.ndarray:
        return np.diff(sizes_to_offsets(self.values)[self.bounds])

    def split(self) -> list[np.ndarray]:
        offsets = self.bounds.tolist()
        return [
            self.values[start:end]
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]

    def where(self, mask: np.ndarray) -> "Runs":
        indices = np.flatnonzero(mask)
        return Runs(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Runs":
        """Return the sorted distinct values of each row."""
        ordered = Runs(self.values.copy(), self.bounds)
        for row in ordered.split():
            row.sort()
        return ordered.where(
            (self.places() == 0) | (ordered.values != np.roll(ordered.values, 1))
        )

    def counted(self) -> tuple["Runs", np.ndarray]:
        """Return each row's sorted distinct values and their counts. Values must fit in uint32."""
        keys, counts = np.unique(
            (self.owners() << 32) + self.values, return_counts=True
        )
        bounds = np.searchsorted(keys, np.arange(len(self.bounds)) << 32)
        return Runs(keys % 2**32, bounds), counts

    def ngrams(self, n: int, short_whole: bool = False) -> "Runs":
        """Hash each n-gram of hashes. With ``short_whole``, a shorter row counts as one n-gram."""
        positions = self.places()
        remaining = np.repeat(self.sizes(), self.sizes()) - positions
        hashes = self.values
        for step in range(1, n):
            hashes = hashes * GOLDEN_GAMMA + np.roll(self.values, -step) * (
                remaining > step
            )
        is_ngram_start = (remaining >= n) | (short_whole & (positions == 0))
        return Runs(mix64(hashes), self.bounds).where(is_ngram_start)

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of 64-bit values to an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


class Words:
    """A batch of texts tokenized into words, split on ASCII whitespace by default."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = _NOT_SPACE):
        # Append a space to each text so that words cannot span text boundaries.
        delimited = pc.binary_join_element_wise(
            pc.fill_null(texts.cast(pa.string()), ""), "", " "
        )
        _, offsets, data = delimited.buffers()
        self._text_bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
        # The padding lets eight bytes be read from any position.
        self._data = data.to_pybytes()[: self._text_bounds[-1]] + b" " * 8
        self._inside = self._members(word_bytes)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Split into lowercase alphanumeric words. Each Chinese or Japanese character is a word."""
        delimited = pc.replace_substring_regex(texts, _UNICODE_BREAK_PATTERN, r" \1 ")
        return cls(pc.utf8_lower(delimited), _LETTER_OR_DIGIT)

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count each text's bytes in a ``byte_class``, which must exclude the space character."""
        return np.add.reduceat(
            self._members(table), self._text_bounds[:-1], dtype=np.int64
        )

    def ids(self) -> Runs:
        """Dictionary-encode the words, assigning a small integer ID to each distinct word."""
        word_data = np.frombuffer(self._data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.lengths)),
            pa.py_buffer(word_data),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)
        return Runs(
            words.dictionary_encode().indices.to_numpy().astype(np.int64), self.bounds
        )

    def hashes(self) -> Runs:
        """Return a 64-bit hash of each word that is stable across batches."""
        n_chunks = (self.lengths + 7) // 8
        chunk_bounds = sizes_to_offsets(n_chunks)
        offsets = 8 * (
            np.arange(chunk_bounds[-1]) - np.repeat(chunk_bounds[:-1], n_chunks)
        )
        starts = np.repeat(self._starts, n_chunks)
        lengths = np.repeat(self.lengths, n_chunks)
        chunk_hashes = self._hash_chunks(starts + offsets, lengths - offsets)
        return Runs(
            mix64(np.add.reduceat(chunk_hashes, chunk_bounds[:-1])), self.bounds
        )

    def stems(self, n_bytes: int) -> Runs:
        """Hash each word's prefix of ``n_bytes`` (at most 8) and whether the word was truncated."""
        prefix_hashes = self._hash_chunks(
            self._starts, np.minimum(self.lengths, n_bytes)
        )
        return Runs(prefix_hashes + (self.lengths > n_bytes), self.bounds)

    def _members(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self._data.translate(table), np.bool_)

    def _hash_chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each byte range's length together with up to eight of its leading bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        return mix64(chunks + lengths.astype(np.uint64) * GOLDEN_GAMMA)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive size-limited chunks. An oversized text gets its own chunk, unsplit."""
    offsets = sizes_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        n_within_limit = (
            np.searchsorted(offsets, offsets[start] + _MAX_CHUNK_BYTES) - 1 - start
        )
        size = int(np.clip(n_within_limit, 1, _MAX_CHUNK_TEXTS))
        yield texts.slice(start, size)
        start += size


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-limited chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in filters.
    return arrow_udf(apply, result_type).asNondeterministic()(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
