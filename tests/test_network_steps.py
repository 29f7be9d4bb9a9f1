from types import SimpleNamespace

import numpy as np

from lintel.models import neural
from lintel.models.base import Trial
from lintel.models.moments import Moments
from lintel.models.training_set import PRICE


def test_training_step_backpropagates_to_hidden_layers_only():
    shapes = set()

    class ShapeRecordingArray(np.ndarray):
        """An ndarray that records the shape of every array derived from it."""

        def __array_finalize__(self, source):
            shapes.add(self.shape)

    features = np.random.default_rng(0).normal(size=(500, 9))
    labels = 13 + features[:, 0] - features[:, 8]
    columns = np.column_stack([features, labels])
    trial = Trial(
        {
            "hidden_layers": (16, 5),
            "learning_rate": 0.02,
            "alpha": 0.0,
            "batch_size": 32,
        }
    )
    data = SimpleNamespace(features=range(9), target=PRICE, partitions=1)
    training = neural._Training.start(
        trial, Moments(500, columns.mean(axis=0), columns.T @ columns), data
    )
    initial_params, training.state = training.state[0], training.state.view(
        ShapeRecordingArray
    )
    training.state = np.asarray(training.descended(features, labels))
    assert {(32, 5), (32, 16)} <= shapes and (32, 9) not in shapes
    assert (training.state[0] != initial_params)[: 10 * 16].all()
    assert (
        np.mean((training.current.outcome(features) - labels) ** 2)
        < 0.05 * labels.var()
    )
