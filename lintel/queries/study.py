"""Pipeline stages from input tables to scored listings, each evaluated lazily when a query first needs it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from lintel.errors import NoTrainingRowsError
from lintel.features.assembly import FeatureModel, fit_features
from lintel.models import kernel
from lintel.models.baseline import fit_baseline
from lintel.models.catalog import CATALOG, TuningEffort
from lintel.models.price_metrics import select_best_model
from lintel.models.training_set import (
    PRICE,
    Target,
    compute_training_digest,
    training_set,
)
from lintel.models.tuning import TunedModel, tune_models, tune_concurrently
from lintel.operators.cleaning import clean_listings, with_train_test_split
from lintel.operators.enrichment import MarketLookups
from lintel.operators.opportunities import with_opportunity_scores
from lintel.operators.scoring import score_listings
from lintel.plans import pricing
from lintel.plans.preparation import FEATURE_STATE
from lintel.plans.processed import REPORTED_COLUMNS
from lintel.plans.workspace import Workspace
from lintel.session import set_codegen_method_limit
from lintel.sources import schemas
from lintel.sources.tables import read_input
from lintel.support.parallel import run_concurrently, repartition_if_small
from lintel.support.storage import materialize, create_scratch_dir

# Candidate model names, or None for all models.
ModelNames = Sequence[str] | None

REUSE_MODELS_SETTING = "spark.lintel.reuseModels"

# Cache of the most recently tuned model per (target, name, effort), with a fingerprint of its inputs.
_LAST_TUNED: dict[tuple[Target, str, TuningEffort], tuple[tuple, TunedModel]] = {}

TABLE_SCHEMAS = {
    "listings": schemas.LISTINGS,
    "market_listings": schemas.MARKET,
    "valuation_requests": schemas.REQUESTS,
    "sentiment_lexicon": schemas.LEXICON,
    "stop_words": schemas.STOP_WORDS,
}


@dataclass
class QueryContext:
    """Per-query context over a folder that contains `<table>.parquet` for each input table."""

    spark: SparkSession
    folder: str
    contenders: ModelNames = None
    effort: TuningEffort = "quick"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_input(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def workspace(self, processed_df: DataFrame | None = None) -> Workspace:
        """Create a scratch workspace, optionally seeded with a processed table as job input."""
        workspace = Workspace(self.spark, create_scratch_dir(self.spark))
        if processed_df is not None:
            workspace.processed.replace(processed_df)
        return workspace

    @cached_property
    def listings(self) -> DataFrame:
        return self.read("listings")

    @cached_property
    def clean(self) -> DataFrame:
        """The valid listings with their train/test split assignment."""
        return with_train_test_split(clean_listings(self.listings))

    @cached_property
    def texts(self) -> DataFrame:
        """`clean`, repartitioned if small to parallelize expensive text processing."""
        return repartition_if_small(self.clean, "listing_id")

    def fit_market(self) -> MarketLookups:
        return MarketLookups.fit(self.read("market_listings"), self.listings)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.fit_market().transform(self.listings)

    @cached_property
    def matched(self) -> DataFrame:
        """`enriched` without the global fallback values, for queries that only need the join level."""
        return MarketLookups.fit(self.read("market_listings")).transform(self.listings)

    @cached_property
    def plain_features(self) -> FeatureModel:
        """The unscaled feature model, excluding area features and text dimensions."""
        return FeatureModel.fit_unscaled(
            self.clean, self.read("sentiment_lexicon"), market=self.fit_market
        )

    def _fit_features(
        self, stop_words: DataFrame | None
    ) -> tuple[FeatureModel, DataFrame]:
        set_codegen_method_limit(self.spark)
        lexicon_df = self.read("sentiment_lexicon")
        return fit_features(
            self.clean,
            lexicon_df,
            stop_words,
            self.fit_market,
            drop=schemas.TEXT_COLUMNS,
        )

    @cached_property
    def plain_table(self) -> DataFrame:
        """The processed table with only the plain features."""
        return self._fit_features(None)[1]

    @cached_property
    def _fitted(self) -> tuple[FeatureModel, DataFrame]:
        return self._fit_features(self.read("stop_words"))

    @property
    def features(self) -> FeatureModel:
        return self._fitted[0]

    @property
    def table(self) -> DataFrame:
        """The processed table with all features."""
        return self._fitted[1]

    def tuned_models(self, target: Target, names: ModelNames) -> list[TunedModel]:
        """Tune the named models (all by default), reusing any this application last tuned on identical data."""
        names = list(names or CATALOG[target])
        if self.spark.conf.get(REUSE_MODELS_SETTING, "true").lower() != "true":
            return tune_models(self.table, target, names, self.effort)
        kernel_options = [
            self.spark.conf.get(key, None) for key in kernel.SPARK_CONF_KEYS.values()
        ]
        session_key = (self.spark.sparkContext.applicationId, *kernel_options)
        cached = {
            name: entry
            for name in names
            if (entry := _LAST_TUNED.get((target, name, self.effort)))
        }
        # The digest requires a scan of all features, so compute it up front only if there is a cached model to reuse.
        fingerprint = (
            (*session_key, compute_training_digest(self.table, target))
            if cached
            else None
        )
        models = {
            name: model
            for name, (cached_fingerprint, model) in cached.items()
            if cached_fingerprint == fingerprint
        }
        if missing := [name for name in names if name not in models]:
            with training_set(self.table, target) as training_data:
                for model in tune_concurrently(training_data, missing, self.effort):
                    models[model.name] = model
                    _LAST_TUNED[target, model.name, self.effort] = (
                        *session_key,
                        training_data.digest,
                    ), model
        return [models[name] for name in names]

    def tuned(self, target: Target, name: str) -> TunedModel:
        return self.tuned_models(target, [name])[0]

    @cached_property
    def winner(self) -> TunedModel:
        """The best candidate price model, as ranked by the leaderboard."""
        try:
            candidates = self.tuned_models(PRICE, self.contenders)
        except NoTrainingRowsError:
            if not self.table.isEmpty():
                raise
            # Fall back to the baseline on empty input so reports return no rows instead of failing.
            return fit_baseline(self.table)
        return select_best_model(self.table, candidates)

    @cached_property
    def priced(self) -> DataFrame:
        """The listings with the best model's predictions, projected to the columns used for scoring and reporting."""
        return self.winner.transform(self.table).select(
            *REPORTED_COLUMNS, "predicted_price"
        )

    @cached_property
    def scored(self) -> DataFrame:
        return score_listings(materialize(self.priced))

    @cached_property
    def opportunities(self) -> DataFrame:
        return with_opportunity_scores(self.scored)

    def saved_for_serving(self) -> Workspace:
        """Save the feature model, best price model and scored listings to a scratch workspace, as a full run would."""
        workspace = self.workspace(self.priced)
        save_tasks = [
            partial(pricing.score_houses, workspace),
            partial(self.features.save, workspace.model_path(FEATURE_STATE)),
            partial(
                self.winner.save, self.spark, workspace.model_path(pricing.PRICE_MODEL)
            ),
        ]
        run_concurrently(self.spark, save_tasks)
        return workspace
