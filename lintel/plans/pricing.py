"""Jobs that train the price models and derive scores and opportunities from their predictions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lintel.explain.importance import feature_importance
from lintel.models.catalog import TuningEffort
from lintel.models.price_metrics import rank_price_models
from lintel.models.training_set import PRICE
from lintel.models.tuning import tune_models
from lintel.operators import opportunities, scoring
from lintel.operators.cohort import Cohort
from lintel.plans.workspace import Workspace
from lintel.support.parallel import run_concurrently

PRICE_MODEL = "price"
COHORT_STATE = "cohort"
PRICE_LEADERBOARD = "price_leaderboard"
PRICE_IMPORTANCE = "price_importance"


def train_price_models(
    workspace: Workspace,
    model_names: Sequence[str] | None = None,
    effort: TuningEffort = "full",
) -> DataFrame:
    """Tune the given price models (default: all), save the one with the lowest test error and return the leaderboard.

    Writes the best model's predictions to the processed table and drops stale scores and pricing gaps from it.
    """
    features_df = workspace.processed.features()
    leaderboard_df, best_model = rank_price_models(
        features_df, tune_models(features_df, PRICE, model_names, effort)
    )
    predictions_df = best_model.transform(
        features_df.drop(*scoring.RESULT_COLUMNS, *opportunities.RESULT_COLUMNS)
    )
    write_tasks = [
        partial(workspace.write_report, PRICE_LEADERBOARD, leaderboard_df),
        partial(best_model.save, workspace.spark, workspace.model_path(PRICE_MODEL)),
        partial(workspace.processed.replace_results, predictions_df),
        lambda: workspace.write_report(
            PRICE_IMPORTANCE, feature_importance(best_model, features_df)
        ),
    ]
    return run_concurrently(workspace.spark, write_tasks)[0]


def score_houses(workspace: Workspace, rank_error: float = 0.0) -> DataFrame:
    """Add scores and value tiers to the processed table, report the top houses and return the results.

    Also saves the cohort summary used to rank new homes, so that serving never scans the listings.
    """
    scored_df = workspace.processed.replace_results(
        scoring.score_listings(workspace.processed.results(), rank_error)
    )
    write_tasks = [
        lambda: workspace.write_report("top_houses", scoring.get_top_houses(scored_df)),
        lambda: Cohort.of(scored_df).save(workspace.model_path(COHORT_STATE)),
    ]
    run_concurrently(workspace.spark, write_tasks)
    return scored_df


def find_opportunities(workspace: Workspace) -> DataFrame:
    """Add pricing gaps and opportunity scores to the processed table, report the top listings and return the results."""
    results_df = workspace.processed.replace_results(
        opportunities.with_opportunity_scores(workspace.processed.results())
    )
    workspace.write_reports(
        {
            "opportunity_leaderboard": partial(
                opportunities.opportunity_leaderboard, results_df
            ),
            "top_undervalued": partial(opportunities.top_undervalued, results_df),
        }
    )
    return results_df
