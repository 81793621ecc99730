"""Vectorised processing of text batches as flat arrays of bytes and words.

A ragged array is stored as flat values plus offsets (the ``bounds`` fields): row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from refreshops.llm.workers import prepare_workers

# Bytes of text processed at a time, chosen to bound memory use and fit the CPU cache.
SLICE_BYTES = 1 << 19


def byte_set(members: Iterable[int]) -> bytes:
    """Build a byte membership lookup table for ``Texts.among``."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


WHITESPACE = byte_set(b" \t\n\v\f\r")


@dataclass(frozen=True)
class WordOffsets:
    """Byte offsets of the words in a batch of texts, grouped by text."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )


@dataclass(frozen=True)
class Texts:
    """A contiguous UTF-8 buffer of newline-terminated texts. Nulls are treated as empty strings."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string array."""
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(filled, empty, newline)
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    def among(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in the given ``byte_set``."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), np.bool_)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def words(self, separators: bytes = WHITESPACE) -> WordOffsets:
        """Split into words on runs of ``separators``, a ``byte_set`` that must include newline."""
        word_mask = ~self.among(separators)
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        return WordOffsets(
            self.data, word_mask, starts, ends, np.searchsorted(starts, self.bounds)
        )


def batched_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array | None],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that passes whole texts to ``batch_fn``, about ``slice_bytes`` at a time.

    If the result for a multi-row batch would be too large, ``batch_fn`` may return None. The batch
    is then split in half and each half is retried.
    """

    def apply_or_split(texts: pa.Array) -> Iterator[pa.Array]:
        if (result := batch_fn(texts)) is not None:
            yield result
        else:
            yield from apply_or_split(texts[: len(texts) // 2])
            yield from apply_or_split(texts[len(texts) // 2 :])

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield from apply_or_split(texts[row_slice])

    prepare_workers()
    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return one or more consecutive row slices, each at most one text over ``slice_bytes``."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    split_indices = np.flatnonzero(np.diff(start_offsets // slice_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged byte array as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
