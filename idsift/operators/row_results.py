"""Arrow UDFs of one row's values whose results are large, such as pixels and tensors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Results wait in the worker until they take so many bytes.
WAITING_BYTES = 8 << 20
ROWS_AT_ONCE = 64


def _size(value) -> int:
    if isinstance(value, dict):
        return sum(map(_size, value.values()))
    return value.nbytes if isinstance(value, np.ndarray) else len(value) if isinstance(value, bytes | str) else 8


def _column(values: list, kind: pa.DataType) -> pa.Array:
    """The values as an Arrow array; NumPy arrays are joined, never turned into Python numbers."""
    if not pa.types.is_list(kind):
        return pa.array(values, kind)
    ends = np.cumsum([0] + [0 if value is None else len(value) for value in values])
    flat = np.concatenate([np.empty(0, np.float32)] + [value for value in values if value is not None])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind.value_type), type=kind,
                                    mask=pa.array([value is None for value in values]))


def row_udf(returns: T.DataType) -> Callable:
    """Turn a function of one row's values into a UDF; arrays come as NumPy arrays, structs as dicts.

    Spark fills a batch by the size of its input.  Small files thus come by the thousand,
    and their tensors together may take gigabytes.  Here results leave the worker after every
    few megabytes, however many rows came in."""
    kind = to_arrow_type(returns)

    def decorate(function: Callable):
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                waiting, size = [], 0
                for start in range(0, len(columns[0]), ROWS_AT_ONCE):
                    for values in zip(*(column.slice(start, ROWS_AT_ONCE).to_pylist() for column in columns)):
                        waiting.append(function(*values))
                        size += _size(waiting[-1])
                        if size >= WAITING_BYTES:
                            yield _column(waiting, kind)
                            waiting, size = [], 0
                if waiting:
                    yield _column(waiting, kind)
                del batch, columns, waiting  # before the next batch comes, which may be as large

        return F.arrow_udf(run, returns)

    return decorate
