"""Training passes leave no weights behind with the driver."""

from __future__ import annotations

import numpy as np

from idsift.plans import network_training


def test_weights_of_a_pass_are_dropped(spark, monkeypatch):
    sent = []
    context = type(spark.sparkContext)
    broadcast = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda self, value: sent.append(broadcast(self, value)) or sent[-1])
    layout = network_training._layout(5, 4, 3)
    weights = np.linspace(-1, 1, sum(int(np.prod(shape)) for _, shape in layout))
    rows = spark.createDataFrame([(i % 3, [float(i), 1.0, 2.0, 3.0]) for i in range(9)], "label int, x array<float>")
    n, loss, _, gradient = network_training.head_pass(rows, weights, layout)
    assert n == 9 and loss > 0 and gradient.shape == weights.shape
    assert len(sent) == 1 and not sent[0]._jbroadcast.isValid()
