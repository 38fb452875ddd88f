"""A keyed permutation of row numbers: each number finds its new place on its own.

Rows are thus reshuffled without sorting or moving them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def _mixed(values: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from pairs of values and keys."""
    x = (values ^ key) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def permuted(index: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """The places of ``index`` (0 to n - 1) in the permutation that each ``key`` stands for.

    A Feistel network permutes a rectangle of at least n cells: its rounds add to the row
    a number drawn from the column, and in turn.  The few numbers that land in a cell
    beyond n go through it again, which keeps the whole a permutation."""
    height = max(math.isqrt(max(n - 1, 0)) + 1, 1)
    width = max(-(-n // height), 1)
    place, key = index.astype(np.uint64), key.astype(np.int64).view(np.uint64)
    rows, columns = np.uint64(height), np.uint64(width)
    todo = np.arange(len(place))
    while len(todo):
        row, column = place[todo] // columns, place[todo] % columns
        keys = key[todo]
        for step in range(ROUNDS):
            keys = _mixed(keys, np.uint64(step + 1))
            if step % 2:
                column = (column + _mixed(row, keys) % columns) % columns
            else:
                row = (row + _mixed(column, keys) % rows) % rows
        place[todo] = row * columns + column
        todo = todo[place[todo] >= np.uint64(n)]
    return place.astype(np.int64)


def permute(index: Column, key: Column, n: int) -> Column:
    """Column form of ``permuted``."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), keys.to_numpy(), n))

    return place(index, key)
