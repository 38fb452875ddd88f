"""Tensors leave the workers in small parts, however many small images come in one batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from idsift.operators import row_results

SCHEMA = "path string, height int, width int, data binary"


@pytest.fixture()
def small_images(spark):
    random = np.random.default_rng(4)
    rows = [(f"{i}.png", 5, 7, random.integers(0, 256, 105, np.uint8).tobytes()) for i in range(300)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def parts(monkeypatch, function, *columns):
    """The arrays that a worker would send for one batch of these columns."""
    monkeypatch.setattr(row_results.F, "arrow_udf", lambda run, returns: run)
    run = row_results.row_udf(T.ArrayType(T.FloatType()))(function)
    return list(run(iter([tuple(map(pa.array, columns))])))


def test_results_leave_in_parts_of_a_few_megabytes(monkeypatch):
    sent = parts(monkeypatch, lambda i: None if i % 7 == 0 else np.full(49152, i, np.float32), list(range(300)))
    assert len(sent) > 5 and max(part.nbytes for part in sent) < 2 * row_results.WAITING_BYTES
    values = [value for part in sent for value in part]
    assert [None if not v.is_valid else (len(v), v[0].as_py()) for v in values] == [
        None if i % 7 == 0 else (49152, i) for i in range(300)]


def test_a_batch_is_dropped_before_the_next_one_comes(monkeypatch):
    monkeypatch.setattr(row_results.F, "arrow_udf", lambda run, returns: run)
    run, held = row_results.row_udf(T.BinaryType())(lambda data: data[:1]), []

    def batches():
        for _ in range(4):
            held.append(pa.total_allocated_bytes())
            yield (pa.array([bytes(1 << 20)] * 20),)

    start = pa.total_allocated_bytes()
    assert sum(len(part) for part in run(batches())) == 80
    assert max(held) - start < 10 << 20
