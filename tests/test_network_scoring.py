import tracemalloc

import numpy as np
import pytest

from lintel.models.neural import NeuralModel


@pytest.mark.parametrize("outputs", [1, 3])
def test_scoring_computes_activations_in_chunks_to_bound_memory(outputs):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(10_001, 4))
    w_hidden = rng.normal(size=(5, 64))
    w_output = rng.normal(size=(65, outputs))
    model = NeuralModel(
        np.ones(4),
        np.full(4, 2.0),
        np.array([4, 64, outputs]),
        np.r_[w_hidden.ravel(), w_output.ravel()],
    )
    tracemalloc.start()
    try:
        scores, (_, peak_bytes) = (
            model.scores(features),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    hidden = np.maximum((features - 1) / 2 @ w_hidden[:-1] + w_hidden[-1], 0)
    np.testing.assert_allclose(
        scores, hidden @ w_output[:-1] + w_output[-1], rtol=0, atol=1e-12
    )
    assert peak_bytes < hidden.nbytes / 4
    assert model.scores(features[:0]).shape == (0, outputs)
