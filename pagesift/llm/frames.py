"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import NumericType

from pagesift.llm.kernels.arrays import sizes_to_offsets, find_run_starts
from pagesift.storage.scratch import MaterializedFrame, store

CHUNK_BYTES = 1 << 20


class PassthroughFrame:
    """Passes the caller's columns through an operator under aliases that cannot collide with its internal columns.

    `frame` contains the aliased columns and the named `inputs`. Only names change, so column pruning still applies.
    """

    def __init__(self, rows: DataFrame, **inputs: Column | str):
        self._names = {
            f"_carried_{position}": name for position, name in enumerate(rows.columns)
        }
        self._inputs = set(inputs)
        self.frame = rows.select("*", *inputs.values()).toDF(*self._names, *inputs)

    @property
    def spread(self) -> Column:
        """A salt for splitting hot keys: a hash of the inputs and all numeric columns, stable across task retries."""
        numeric_columns = {
            field.name
            for field in self.frame.schema
            if isinstance(field.dataType, NumericType)
        }
        return xxhash64(*sorted(self._inputs | numeric_columns))

    def restore(self, df: DataFrame, outputs: dict[str, Column | str]) -> DataFrame:
        """Select the caller's original columns followed by `outputs`. An output replaces a column of the same name."""
        output_columns = {
            name.lower(): (col(value) if isinstance(value, str) else value).alias(name)
            for name, value in outputs.items()
        }
        restored_columns = [
            output_columns.pop(name.lower(), col(alias).alias(name))
            for alias, name in self._names.items()
        ]
        return df.select(*restored_columns, *output_columns.values())


def bounded_sample(rows: DataFrame, size: int, *keys: str) -> MaterializedFrame:
    """Sample the `size` rows with the smallest hashes of `keys`.

    Rows are prefiltered so that only a small multiple of `size` reaches the task that sorts them.
    """
    hash_fraction = shiftrightunsigned(xxhash64(*keys), 11) / 2**53
    candidates_df = rows.where(
        hash_fraction
        < (2 * size + 100)
        / max(rows.agg(approx_count_distinct(hash_fraction)).first()[0], 1)
    )
    return store(candidates_df.orderBy(hash_fraction, *keys).limit(size))


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split a text or list array at row boundaries, with about `chunk_bytes` bytes or items each."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = find_run_starts(
        sizes_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // chunk_bytes
    )
    return (
        slice(start, end)
        for start, end in pairwise(np.append(starts, len(values)).tolist())
    )


def apply_chunked_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF, in chunks bounded by the size of the first column.

    The UDF is marked non-deterministic only to stop the optimiser from duplicating it into a filter or a second
    projection, which would evaluate it twice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in chunk_slices(arrays[0], chunk_bytes):
                yield func(*(array[chunk_slice] for array in arrays))

    return arrow_udf(process_batches, return_type).asNondeterministic()(*columns)
