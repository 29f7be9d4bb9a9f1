import tracemalloc

import numpy as np

from lintel.models import kernel
from lintel.models.base import Trial
from lintel.models.kernel import KernelModel


def test_accumulate_systems_weights_basis_without_extra_copy():
    rng = np.random.default_rng(0)
    n_rows = 2000
    dim = 257
    features = rng.normal(size=(n_rows, 3))
    labels = rng.normal(size=n_rows)
    models = [
        KernelModel(
            np.zeros(3), np.ones(3), features[: dim - 1], rng.normal(size=(dim, 1))
        )
        for _ in range(3)
    ]
    fits = [
        (Trial({"epsilon": epsilon}), model)
        for epsilon, model in zip((0.05, 0.1, 0.3), models)
    ]
    systems = np.zeros((3, 1, 1 + dim + dim * (dim + 1) // 2))
    scratch = np.empty((dim + n_rows) * dim)
    tracemalloc.start()
    try:
        kernel._accumulate_systems(features, labels, fits, list(systems), scratch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    kernel._accumulate_systems(features[:0], labels[:0], fits, list(systems), scratch)
    basis = models[0].basis(features)
    for (trial, model), [actual] in zip(fits, systems, strict=True):
        loss, curvature, rhs = kernel._quadratic_upper_bound(
            basis @ model.weights, labels, trial.settings["epsilon"]
        )
        gram = (basis.T @ (curvature * basis))[np.triu_indices(dim)]
        np.testing.assert_allclose(
            actual, np.r_[loss.sum(), rhs[:, 0] @ basis, gram], rtol=1e-10
        )
    assert peak_bytes < basis.nbytes / 2
