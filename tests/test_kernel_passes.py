import tracemalloc
from types import SimpleNamespace

import numpy as np

from lintel.models import kernel
from lintel.models.base import Trial
from lintel.models.kernel import KernelModel
from lintel.models.training_set import TIER


def test_trials_on_same_fold_share_basis_computed_in_bounded_chunks(monkeypatch):
    rng, n_rows = np.random.default_rng(0), 10_000
    block = {
        "features": rng.normal(size=(n_rows, 3)),
        "label": rng.integers(3, size=n_rows),
        "draw": np.arange(n_rows),
    }
    landmarks, fits = rng.normal(size=(2, 6, 3)), []
    for cost, weights in enumerate(
        (np.zeros((7, 3)), np.zeros((7, 3)), rng.normal(size=(7, 3))), 1
    ):
        for fold in range(2):
            model = KernelModel(np.zeros(3), np.ones(3), landmarks[fold], weights)
            fits.append((Trial({"C": cost, "gamma": "scale"}, fold), model))
    chunk_sizes, original = [], KernelModel.basis
    monkeypatch.setattr(
        KernelModel,
        "basis",
        lambda model, rows: chunk_sizes.append(len(rows)) or original(model, rows),
    )
    monkeypatch.setattr(
        kernel, "sum_over_partitions", lambda rows, summarize, _: summarize(rows)
    )
    systems = kernel._build_weighted_systems(
        SimpleNamespace(rows=[block], target=TIER, partitions=1), fits, 2
    )
    assert sum(chunk_sizes) == n_rows and max(chunk_sizes) <= 2048

    for (trial, model), system in zip(fits, systems, strict=True):
        train_mask = block["draw"] % 2 != trial.held_out
        sq_distances = (
            (block["features"][train_mask, None] - model.landmarks) ** 2
        ).sum(axis=2)
        basis = np.column_stack([np.exp(-sq_distances), np.ones(len(sq_distances))])
        loss, curvature, rhs = kernel._quadratic_upper_bound(
            basis @ model.weights, block["label"][train_mask], None
        )
        for tier, actual in enumerate(system):
            gram = (basis.T * curvature[:, tier] @ basis)[np.triu_indices(7)]
            np.testing.assert_allclose(
                actual,
                np.r_[loss[:, tier].sum(), rhs[:, tier] @ basis, gram],
                rtol=1e-10,
            )


def test_scoring_computes_kernel_values_in_chunks_to_bound_memory():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(1985, 3))
    landmarks = rng.normal(size=(1024, 3))
    weights = rng.normal(size=(1025, 3))
    model = KernelModel(np.ones(3), np.full(3, 2.0), landmarks, weights)
    tracemalloc.start()
    try:
        scores, (_, peak_bytes) = (
            model.scores(features),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    sq_distances = (((features[:, None] - landmarks) / 2) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        scores, np.exp(-sq_distances) @ weights[:-1] + weights[-1], atol=1e-11
    )
    assert peak_bytes < 1024 * 1024
    assert model.scores(features[:0]).shape == (0, 3)


def test_predicts_intercept_when_squared_norm_overflows():
    model = KernelModel(
        np.zeros(1),
        np.ones(1),
        np.array([[0.0], [1.0]]),
        np.array([[1.0], [2.0], [7.0]]),
    )
    with np.errstate(over="ignore"):
        assert model.outcome(np.array([[1e200], [-1e200]])).tolist() == [7.0, 7.0]
