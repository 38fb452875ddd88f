"""The keyed permutation of row numbers, and batches drawn with it."""

from __future__ import annotations

import numpy as np
import pytest

from idsift.functions.permutation import permuted


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 1023, 99_991])
def test_every_place_is_taken_once(n):
    for key in (0, -1, 12345):
        assert (np.sort(permuted(np.arange(n), np.full(n, key), n)) == np.arange(n)).all()


def test_places_do_not_depend_on_their_company():
    index, keys = np.arange(500), np.arange(500) % 3
    together = permuted(index, keys, 500)
    assert all(permuted(index[i:i + 1], keys[i:i + 1], 500)[0] == together[i] for i in range(500))


def test_orders_look_random():
    """Over many keys each row comes to each place about equally often, and neighbours part."""
    n, orders = 10, 20_000
    keys = np.repeat(np.arange(orders), n)
    places = permuted(np.tile(np.arange(n), orders), keys, n).reshape(orders, n)
    counts = np.stack([np.bincount(places[:, i], minlength=n) for i in range(n)])
    assert abs(counts / orders - 1 / n).max() < 0.02
    follow = (places[:, 1:] - places[:, :-1] == 1).mean()
    assert abs(follow - 1 / n) < 0.02
