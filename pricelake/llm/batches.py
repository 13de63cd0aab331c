"""Utilities for running NumPy code over a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` of `column`. Values are never split."""
    for batch in batches:
        sizes = _get_byte_sizes(batch[column]) + 1
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]
        # Workers are reused across tasks, so release freed memory that Arrow's pool would retain.
        pa.default_memory_pool().release_unused()


def _get_byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, binary value or numeric list."""
    if pa.types.is_list(values.type):
        lengths = values.value_lengths()
        item_size = values.type.value_type.byte_width
    else:
        lengths, item_size = pc.binary_length(values), 1
    return lengths.fill_null(0).to_numpy().astype(np.int64) * item_size


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert a stream of small `rows` to record batches of up to 4096 rows."""
    while chunk := list(islice(rows, 4096)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def map_slices(
    rows: DataFrame,
    column: str,
    transform_factory: Callable[
        [], Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]
    ],
    output_ddl: str,
    keep: bool = False,
) -> DataFrame:
    """Append the columns in `output_ddl`, computed from a string, binary or list `column`.

    `transform_factory` runs once per task and returns the transform, so models and caches are
    initialized only once. The transform receives one slice of the column at a time. `column` is
    dropped unless `keep` is set.
    """
    passthrough_fields = [
        field for field in rows.schema if keep or field.name != column
    ]
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_fields = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch in slice_batches(batches, column):
            result = batch.select(passthrough_names)
            for arrow_field, values in zip(
                arrow_fields, transform(batch[column]), strict=True
            ):
                result = result.append_column(
                    arrow_field, pa.array(values).cast(arrow_field.type)
                )
            yield result

    return rows.mapInArrow(
        process_partition, StructType([*passthrough_fields, *added_schema])
    )


class MemoizedFunction:
    """Memoize a vectorized binary-to-binary function so that it only runs on cache misses.

    The cache stops growing at `capacity` bytes, by which point it holds nearly all frequent values.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity: int = 2**26
    ) -> None:
        self._compute = func
        self._capacity = capacity
        self._keys = self._results = pa.array([], pa.large_binary())

    def __call__(self, values: pa.Array) -> pa.Array:
        encoded = values.cast(pa.large_binary()).dictionary_encode()
        matches = pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(matches >= 0)
        is_miss = np.ones(len(encoded.dictionary), bool)
        is_miss[matches[hit_indices]] = False
        new_keys = encoded.dictionary.filter(is_miss)
        new_results = self._compute(new_keys).cast(pa.large_binary())
        results = pa.concat_arrays([self._results.take(hit_indices), new_results])
        result_indices = np.argsort(
            np.concatenate([matches[hit_indices], np.flatnonzero(is_miss)])
        )
        if self._keys.nbytes + self._results.nbytes < self._capacity:
            self._keys = pa.concat_arrays([self._keys, new_keys])
            self._results = pa.concat_arrays([self._results, new_results])
        return results.take(result_indices[encoded.indices.to_numpy()])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes of a string or binary array and its n + 1 zero-based row offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decoded(texts: pa.Array) -> list[str]:
    """Decode `texts` to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert `values` to Python bytes. Nulls become empty."""
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying `data`. This is the inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_segments(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the `parts` between each pair of consecutive `offsets` into one binary value."""
    data, part_offsets = flatten_binary_array(parts)
    return build_binary_array(data, part_offsets[offsets]).cast(pa.binary())


def factorize_values(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode `values` as dense zero-based integer codes, one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment of `values`, or 0 for an empty segment."""
    return np.diff(counts_to_offsets(values)[offsets])


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )
