"""Shared executor-side helpers for processing Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**21


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def iter_chunk_slices(sizes: Any, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each exceeding `target_size` by at most its last item's size."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(chunk_ids)]))


def iter_text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices covering about `CHUNK_BYTES` each. `texts` must not contain nulls."""
    return iter_chunk_slices(pc.binary_length(texts), CHUNK_BYTES)


def to_list_array(values: Any, sizes: Any) -> pa.ListArray:
    """Split `values` into consecutive lists with the given `sizes`."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def text_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap `func(text, *args)` as an Arrow UDF. The text column must not contain nulls.

    To limit memory use, only one chunk of each batch is held as Python objects at a time.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                map(func, *(column[chunk].to_pylist() for column in columns)),
                arrow_type,
            )
            for chunk in iter_text_chunk_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, data_type)
