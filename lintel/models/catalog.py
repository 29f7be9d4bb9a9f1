"""Candidate models and their hyperparameter search spaces."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import Literal

from lintel.functions.draws import SEED
from lintel.models.base import Learner, Settings
from lintel.models.kernel import KernelLearner
from lintel.models.linear import LinearLearner
from lintel.models.mllib import BoostingLearner, ForestLearner, LogisticLearner
from lintel.models.neural import STEPS_PER_JOB, NeuralLearner
from lintel.models.training_set import PRICE, TIER

TuningEffort = Literal["full", "quick"]


@dataclass(frozen=True)
class SearchConfig:
    """A search over `grid` with `folds`-fold cross-validation: `tries` random samples if set, otherwise exhaustive.

    The best candidate is refitted on all rows, with `refit` overriding its hyperparameters.
    """

    grid: Mapping[str, Sequence]
    folds: int
    tries: int | None = None
    refit: Mapping[str, object] = field(default_factory=dict)

    def candidates(self) -> list[Settings]:
        combinations = [
            dict(zip(self.grid, values)) for values in product(*self.grid.values())
        ]
        return (
            combinations
            if self.tries is None
            else random.Random(SEED).sample(
                combinations, min(self.tries, len(combinations))
            )
        )


@dataclass(frozen=True)
class Candidate:
    """A learner with its full and quick search configs. `variant` describes deviations from the standard algorithm."""

    learner: Learner
    full: SearchConfig
    quick: SearchConfig | None = None
    variant: str | None = None

    def search(self, effort: TuningEffort) -> SearchConfig:
        return {"full": self.full, "quick": self.quick or self.full}[effort]


# Hyperparameter search spaces.
RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 500.0)
_TREE_GRID = {
    "depth": (4, 6, 8, 10, 12),
    "min_split_rows": (5, 10, 20, 40),
    "min_leaf_rows": (4, 8, 16, 32),
}
_FOREST_GRID = {
    "trees": (200, 300, 400),
    "depth": (6, 10, 14, 16),
    "min_split_rows": (5, 10, 20),
    "min_leaf_rows": (2, 4, 8),
}
_BOOSTING_GRID = {
    "trees": (150, 300, 450),
    "learning_rate": (0.01, 0.03, 0.05, 0.1),
    "row_share": (0.7, 0.85, 1.0),
    "least_gain": (0.0,),
}
_SHALLOW_BOOSTING_GRID = _BOOSTING_GRID | {
    "depth": (2, 3, 4),
    "min_split_rows": (5, 10, 20),
    "min_leaf_rows": (4, 8, 16),
}
_DEEP_BOOSTING_GRID = _BOOSTING_GRID | {
    "depth": (3, 4, 5, 6),
    "feature_share": (0.6, 0.8, 1.0),
    "min_leaf_rows": (1, 5, 10),
    "bins": (256,),
}
_KERNEL_GRID = {"gamma": ("scale",), "landmarks": (1024,), "max_passes": (100,)}
# Use fewer landmarks for classification: it solves one linear system per tier, each at quadratic cost in the landmarks.
_TIER_KERNEL_GRID = _KERNEL_GRID | {"landmarks": (640,)}
_NETWORK_GRID = {
    "hidden_layers": ((64, 32), (128, 64), (128, 64, 32)),
    "learning_rate": (0.001, 0.005, 0.01),
    "alpha": (0.001, 0.01, 0.05),
    "max_passes": (300,),
}

# Quick searches compare two candidates on two folds. Forests are tuned with few trees and refitted at full size, and
# boosting uses a higher learning rate so that its validation loss plateaus sooner.
_QUICK_TREE_SEARCH = SearchConfig(
    {"depth": (6, 8), "min_split_rows": (20,), "min_leaf_rows": (16,)}, folds=2
)
_QUICK_FOREST_SEARCH = SearchConfig(
    {"trees": (16,), "depth": (8,), "min_leaf_rows": (4, 8), "feature_share": (0.3,)},
    folds=2,
    refit={"trees": 200},
)
_QUICK_BOOSTING_GRID = {
    "trees": (450,),
    "learning_rate": (0.3,),
    "min_leaf_rows": (10,),
    "least_gain": (0.002,),
}
_QUICK_KERNEL_GRID = {"C": (1.0, 5.0), "tolerance": (0.02,)}
_QUICK_NETWORK_SEARCH = SearchConfig(
    _NETWORK_GRID
    | {
        "hidden_layers": ((64, 32),),
        "learning_rate": (0.005,),
        "alpha": (0.01, 0.05),
        "batch_size": (64,),
    },
    folds=2,
)

_LEAF_SIZE_NOTE = (
    "the least rows to split are enforced by a least leaf size of half as many"
)
_BOOSTING_NOTE = "first tree at full weight; number of trees set by held-out loss"
_NO_LEAF_PENALTY_NOTE = "no squared leaf penalty; the least leaf weight is a row count"
_LANDMARKS_NOTE = "kernel approximated on landmark rows"
_AVERAGING_NOTE = (
    f"Adam within partitions, averaged between them every {STEPS_PER_JOB} steps"
)

PRICE_MODELS = {
    "linear": Candidate(
        LinearLearner(), SearchConfig({"intercept": (True, False)}, folds=5)
    ),
    "ridge": Candidate(
        LinearLearner(), SearchConfig({"alpha": RIDGE_PENALTIES}, folds=5)
    ),
    "tree": Candidate(
        ForestLearner(),
        SearchConfig(
            _TREE_GRID | {"feature_share": ("sqrt", "log2", 0.5, 0.8)},
            folds=5,
            tries=20,
        ),
        _QUICK_TREE_SEARCH,
        _LEAF_SIZE_NOTE,
    ),
    "forest": Candidate(
        ForestLearner(),
        SearchConfig(
            _FOREST_GRID | {"feature_share": ("sqrt", "log2", 0.3, 0.5)},
            folds=3,
            tries=8,
        ),
        _QUICK_FOREST_SEARCH,
        _LEAF_SIZE_NOTE,
    ),
    "boosting": Candidate(
        BoostingLearner(),
        SearchConfig(_SHALLOW_BOOSTING_GRID, folds=3, tries=8),
        SearchConfig(_QUICK_BOOSTING_GRID | {"depth": (2, 3)}, folds=2),
        f"{_BOOSTING_NOTE}; {_LEAF_SIZE_NOTE}",
    ),
    "regularized_boosting": Candidate(
        BoostingLearner(),
        SearchConfig(
            _DEEP_BOOSTING_GRID | {"trees": (200, 400, 600)}, folds=3, tries=10
        ),
        SearchConfig(
            _QUICK_BOOSTING_GRID | {"depth": (4,), "feature_share": (0.6, 0.8)}, folds=2
        ),
        f"{_BOOSTING_NOTE}; {_NO_LEAF_PENALTY_NOTE}",
    ),
    "kernel": Candidate(
        KernelLearner(),
        SearchConfig(
            _KERNEL_GRID
            | {"C": (0.05, 0.1, 0.5, 1.0, 5.0), "epsilon": (0.05, 0.1, 0.2, 0.3)},
            folds=3,
            tries=10,
        ),
        SearchConfig(_KERNEL_GRID | _QUICK_KERNEL_GRID | {"epsilon": (0.1,)}, folds=2),
        _LANDMARKS_NOTE,
    ),
    "neural": Candidate(
        NeuralLearner(),
        SearchConfig(_NETWORK_GRID | {"batch_size": (32, 64)}, folds=3, tries=6),
        _QUICK_NETWORK_SEARCH,
        _AVERAGING_NOTE,
    ),
}

TIER_MODELS = {
    "logistic": Candidate(
        LogisticLearner(),
        SearchConfig(
            {"C": (0.01, 0.1, 0.5, 1.0, 5.0, 10.0), "tolerance": (1e-6,)}, folds=3
        ),
        SearchConfig({"C": (0.01, 0.1), "tolerance": (1e-4,)}, folds=2),
    ),
    "tree": Candidate(
        ForestLearner(),
        SearchConfig(_TREE_GRID, folds=3, tries=8),
        _QUICK_TREE_SEARCH,
        _LEAF_SIZE_NOTE,
    ),
    "forest": Candidate(
        ForestLearner(),
        SearchConfig(
            _FOREST_GRID | {"feature_share": ("sqrt", "log2", 0.5)}, folds=3, tries=6
        ),
        replace(
            _QUICK_FOREST_SEARCH,
            grid={**_QUICK_FOREST_SEARCH.grid, "feature_share": ("sqrt",)},
        ),
        _LEAF_SIZE_NOTE,
    ),
    "kernel": Candidate(
        KernelLearner(),
        SearchConfig(
            _TIER_KERNEL_GRID
            | {"C": (0.5, 1.0, 5.0, 10.0), "gamma": ("scale", "auto")},
            folds=3,
            tries=5,
        ),
        SearchConfig(_TIER_KERNEL_GRID | _QUICK_KERNEL_GRID, folds=2),
        f"{_LANDMARKS_NOTE}; each tier against the others",
    ),
    "boosting": Candidate(
        BoostingLearner(),
        SearchConfig(
            _DEEP_BOOSTING_GRID | {"learning_rate": (0.03, 0.05, 0.1)}, folds=3, tries=8
        ),
        SearchConfig(
            _QUICK_BOOSTING_GRID
            | {"depth": (3,), "learning_rate": (0.2, 0.3), "least_gain": (0.005,)},
            folds=2,
        ),
        f"each tier boosted separately; {_BOOSTING_NOTE}; {_NO_LEAF_PENALTY_NOTE}",
    ),
    "neural": Candidate(
        NeuralLearner(),
        SearchConfig(_NETWORK_GRID | {"batch_size": (200,)}, folds=3, tries=5),
        _QUICK_NETWORK_SEARCH,
        _AVERAGING_NOTE,
    ),
}

CATALOG = {PRICE: PRICE_MODELS, TIER: TIER_MODELS}
