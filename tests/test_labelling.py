"""Images to label next and label giveaways, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from idsift.functions import imaging
from idsift.plans import labelling as L
from idsift.plans.current import current_predictions
from idsift.sources import tables as TB
from tests.pngdata import rgb_png

ROOT = "file:" + TB.SERVING_ROOT


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chosen_images_are_the_least_certain_ones(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    labels = defaultdict(set)
    for r in TB.image_manifest(spark, tables).collect():
        if r.image_path is not None and r.actual_class_id in (0, 1, 2):
            labels["file:" + (r.image_path if r.image_path.startswith("/") else TB.SERVING_ROOT + r.image_path)].add(r.actual_class_id)
    models = {r.model_id for r in TB.model_registry(spark, tables).collect()}
    scores = defaultdict(list)
    for r in current_predictions(TB.score_log(spark, tables)).collect():
        if r.model_id in models:
            scores[r.image_path].append([r.class_0_prob, r.class_1_prob, r.class_2_prob])
    found = []
    for r in TB.id_images(spark, tables).where(F.col("path").startswith(ROOT)).collect():
        name = r.path.removeprefix(ROOT)
        if name.lower().endswith((".png", ".jpg", ".jpeg")) and len(labels[r.path]) != 1 and name in scores:
            if imaging.try_decode_rgb(bytes(r.content)) is not None:
                top = np.sort(np.mean(scores[name], axis=0))
                found.append((round(top[2] - top[1], 6), name, len(scores[name]), bytes(r.content)))
    wanted, seen = [], set()
    for margin, name, n, content in sorted(found):
        if content not in seen:
            seen.add(content)
            wanted.append((len(wanted) + 1, name, n, margin))
    got = L.choose_images_to_label_from_tables(spark, tables, f"{scratch}/csv").orderBy("rank").collect()
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in wanted[:100]]
    assert [r.margin for r in got] == pytest.approx([w[3] for w in wanted[:100]], abs=2e-6)
    written = spark.read.option("header", True).csv(f"{scratch}/csv")
    assert written.columns == ["image_path"] and written.count() == len(got)


def test_giveaways_match_guessing_image_by_image(spark):
    small, wide = (rgb_png(np.full((2, w, 3), 7, np.uint8)) for w in (2, 5))
    rows = [("a", "forged", f"x/{i}.jpg", small) for i in range(4)] + [("a", "valid", f"x/{i}.PNG", small) for i in range(3)]
    rows += [("a", "valid", "x/noext", wide), ("b", "valid", "zip!y/1.png", wide), ("a", "forged", "x/bad.jpg", b"junk")]
    images = spark.createDataFrame(rows, "image_set string, class string, source string, content binary")
    got = {(r.image_set, r.property): r for r in L.label_giveaways(images).collect()}
    kept = [r for r in rows if r[3] != b"junk"]
    values = {"extension": lambda r: r[2].lower().rpartition(".")[2] if "." in r[2] else None, "dimensions": lambda r: r[3],
              "length": lambda r: len(r[3]), "format": lambda r: "png", "none": lambda r: 0}
    assert len(got) == 10
    for (name, prop), row in got.items():
        of_set = [r for r in kept if r[0] == name]
        guessed = 0
        for image in of_set:
            others = Counter(r[1] for r in of_set if r is not image and values[prop](r) == values[prop](image))
            own = others.pop(image[1], 0)
            guessed += own > max(others.values(), default=0)
        assert (row.n_images, row.n_values, row.n_guessed) == (len(of_set), len({values[prop](r) for r in of_set}), guessed)
        assert row.guessed_share == guessed / len(of_set)


def test_both_sets_of_images_are_checked(spark, data_root):
    rows = L.find_label_giveaways_from_tables(spark, f"{data_root}/sf0.001").collect()
    assert {r.image_set for r in rows} == {"training", "evaluation"} and len(rows) == 10
    assert all(r.n_values == 1 for r in rows if r.property == "none")
