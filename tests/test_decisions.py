"""Cut-offs and temperatures fitted to the scoring log."""

from __future__ import annotations

import numpy as np
import pytest

from idsift.models import classifier as C
from idsift.models.registry import load_registered_model
from idsift.plans import decisions as D
from idsift.sources import tables as TB
from tests.compare import assert_same_rows, duck

LOG = "score_id bigint, model_id string, image_path string, attempt int, logits array<float>"
MANIFEST = "image_path string, actual_class_id int"


def judged(spark, rows):
    """A made-up log and manifest from (model, logits, true class)."""
    log = [(i, model, f"{i}.png", 1, logits) for i, (model, logits, _) in enumerate(rows)]
    return spark.createDataFrame(log, LOG), spark.createDataFrame([(f"{i}.png", a) for i, (_, _, a) in enumerate(rows)], MANIFEST)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cutoff_matches_all_pairs(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(D.forgery_cutoff_from_tables(spark, tables), duck(tables), D.FORGERY_CUTOFF_SQL)


def test_cutoff_without_valid_documents_or_room_for_alarms(spark):
    rows = [("forged only", [3.0, 0.0, 0.0], 0), ("no cut", [0.0, 0.0, 0.0], 2), ("no cut", [0.0, 0.0, 0.0], 1)]
    got = {r.model_id: tuple(r)[1:] for r in D.forgery_cutoff(*judged(spark, rows)).collect()}
    assert got == {"forged only": (1, 0, None, None, None), "no cut": (1, 1, 0.5, None, None)}


def mean_loss(rows, temperature):
    z = np.array([logits for logits, _ in rows], float) / temperature
    top = z.max(axis=1)
    return float(np.mean(np.log(np.exp(z - top[:, None]).sum(axis=1)) + top - z[np.arange(len(z)), [a for _, a in rows]]))


def test_temperatures_reach_the_smallest_loss(spark):
    random = np.random.default_rng(3)
    scorings = {
        "sure of itself": [(list(random.normal(0, 20, 3)), int(random.integers(3))) for _ in range(60)],
        "wide logits": [([1000.0, -1000.0, 0.0], k % 3) for k in range(9)],
        "always right": [([1.0, 0.0, 0.0], 0)] * 5,
        "no opinion": [([2.0, 2.0, 2.0], 1)] * 2,
        "mixed": [([1000.0, -1000.0, 3.0], 0)] * 50 + [([0.5, 0.2, 0.1], k % 2) for k in range(20)] + [([900.0, 899.0, 0.0], 1)],
    }
    rows = [(m, [float(np.float32(v)) for v in z], a) for m, some in scorings.items() for z, a in some]
    found = {r.model_id: r for r in D.calibrate_models(*judged(spark, rows)).collect()}
    assert found.keys() == scorings.keys()
    for model in scorings:
        mine, r = [(z, a) for m, z, a in rows if m == model], found[model]
        smallest = min(mean_loss(mine, 1 / s) for s in np.concatenate([np.linspace(0.01, 10, 4000), np.geomspace(0.01, 10, 4000)]))
        assert r.n == len(mine) and 0.1 - 1e-9 <= r.temperature <= 100 + 1e-9
        assert mean_loss(mine, r.temperature) <= smallest + 1e-5
        assert abs(r.loss_before - mean_loss(mine, 1)) < 2e-6 and abs(r.loss_after - mean_loss(mine, r.temperature)) < 2e-6
    assert found["always right"].temperature == pytest.approx(0.1) and found["no opinion"].temperature == 1
    assert found["wide logits"].temperature == pytest.approx(100)


def test_no_scorings_give_no_temperatures(spark):
    assert D.calibrate_models(*(t.limit(0) for t in judged(spark, [("m", [1.0, 2.0, 3.0], 0)]))).count() == 0


def test_loaded_models_apply_their_stored_temperature(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    found = {r.model_id: r.temperature for r in D.calibrate_models_from_tables(spark, tables, f"{scratch}/registry").collect()}
    plain = load_registered_model(TB.model_registry(spark, tables), TB.model_tensors(spark, tables), "pool8-v1")
    model = load_registered_model(spark.read.parquet(f"{scratch}/registry"), TB.model_tensors(spark, tables), "pool8-v1")
    assert plain.temperature == 1 and model.temperature == found["pool8-v1"] != 1
    x = np.random.default_rng(0).normal(size=(2, 192)).astype(np.float32)
    for backend in C.BACKENDS:
        got = C.LoadedModel(C.ImageClassifier.from_bytes(model.to_bytes()), backend).logits(x)
        assert np.allclose(got, plain.logits(x) / model.temperature, rtol=1e-4, atol=1e-6)
