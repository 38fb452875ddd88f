"""Reused pictures against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from idsift.functions.imaging import resize_bilinear
from idsift.plans import reuse
from tests.pngdata import rgb_png


def test_reused_pictures_match_all_pairs(spark):
    random, images = np.random.default_rng(2), {}
    for i in range(25):  # made-up cards with copies, lighter copies and resized ones
        card = np.kron(random.integers(0, 250, (4, 6, 3)), np.ones((10, 10, 1))).astype(np.uint8)
        images[f"{i}.png"] = ("scoring", card)
        if i % 3 == 0:
            images[f"{i}-copy.png"] = ("training" if i % 2 else "scoring", card)
        if i % 4 == 0:
            images[f"{i}-light.png"] = ("training", card + np.uint8(1))
        if i % 5 == 0:
            images[f"{i}-large.png"] = ("training", np.kron(card, np.ones((2, 2, 1))).astype(np.uint8))
    rows = [(name, of, rgb_png(image)) for name, (of, image) in images.items()] + [("bad", "scoring", b"junk")]
    rows += rows[:9]  # a source listed twice is one image
    frame = spark.createDataFrame(rows, "source string, image_set string, content binary")
    found = reuse.find_reused(frame).collect()
    got = {(r.source, r.found_in): r for r in found}
    small = {name: resize_bilinear(image, 32, 32).astype(int) for name, (_, image) in images.items()}
    expected = 0
    for name, (_, image) in images.items():
        for of in ("scoring", "training"):
            others = {o: np.abs(small[o] - small[name]).mean() for o in images if o != name and images[o][0] == of}
            least = min(others.values())
            assert ((name, of) in got) == (least <= 2)
            if least <= 2:
                row, expected = got[name, of], expected + 1
                assert [row.distance, others[row.match]] == pytest.approx([least, least])
                assert row.identical == any(np.array_equal(images[o][1], image) for o in others)
    assert expected == len(found) > 20


def test_no_images_give_no_rows(spark):
    assert reuse.find_reused(spark.createDataFrame([], "source string, image_set string, content binary")).count() == 0


def test_few_looks_of_equal_brightness_are_in_reach_of_each_other():
    """Made-up cards that have all halves, quarters and stripes alike, but not their tiles."""
    random = np.random.default_rng(3)
    tiles = random.choice([-30, 30], (400, 8, 1, 8, 1, 3)) * np.array([1, 1, -1, -1]).reshape(1, 1, 1, 1, 4, 1)
    looks = (128 + np.repeat(tiles, 4, axis=2)).reshape(400, -1)
    sums = looks.astype(np.int64) @ reuse.fitted_patterns(looks).T
    near = (np.abs(sums[:, None] - sums[None]) <= reuse.REACH).all(axis=2)
    assert near.sum() - len(looks) < 0.01 * len(looks) ** 2
