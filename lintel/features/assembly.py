"""Feature pipeline that derives scaled model features for each home, shared by training and serving."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lintel.errors import require_columns
from lintel.features.areas import AreaClusters
from lintel.features.locations import LOCATION_COLUMNS, LocationEncoder
from lintel.features.price_tiers import PriceTiers
from lintel.features.rows import with_row_features
from lintel.features.scaling import Scaler
from lintel.features.sentiment import with_sentiment
from lintel.features.terms import SVD_COLUMNS, TextSvdModel, Vocabulary
from lintel.features.word_lists import WordList
from lintel.operators.enrichment import MarketLookups
from lintel.operators.lookup import LookupTable
from lintel.sources.tables import read_parquet, save_lookups
from lintel.support.parallel import run_concurrently, repartition_if_small
from lintel.support.storage import materialize, read_json, write_json

MARKET_FEATURES = ("median_sqft", "p25_sqft", "p75_sqft", "sqft_range", "median_ppsqft")

# All supported features, in model input order. Zip codes and raw coordinates are excluded because they let a model
# overfit to individual addresses.
FEATURES = (
    "baths",
    "beds",
    "full_baths",
    "lot_size_sqft",
    "is_new_construction",
    "is_hot",
    "bath_bed_ratio",
    "total_rooms",
    "geo_cluster",
    "geo_desirability",
    "room_density_score",
    "luxury_score",
    "renovation_flag",
    "view_flag",
    "amenities_score",
    "condition_flag",
    "hoa_value",
    "sentiment_score",
    "city_te",
    "state_te",
    *MARKET_FEATURES,
    *SVD_COLUMNS,
)


def scaled_name(feature: str) -> str:
    return f"{feature}_rs"


def get_unscaled_feature_names(df: DataFrame) -> list[str]:
    """Return the unscaled feature columns present in `df`, in model input order."""
    existing = set(df.columns)
    return [name for name in FEATURES if name in existing]


def get_scaled_feature_names(df: DataFrame) -> list[str]:
    """Return the scaled feature columns present in `df`, in model input order."""
    existing = set(df.columns)
    return [name for name in map(scaled_name, FEATURES) if name in existing]


@dataclass(frozen=True)
class FeatureModel:
    """The fitted components of the feature pipeline. Components set to None are skipped."""

    lexicon: WordList
    locations: LocationEncoder
    market: MarketLookups | None = None
    areas: AreaClusters | None = None
    text: TextSvdModel | None = None
    scaler: Scaler | None = None

    @classmethod
    def fit_unscaled(
        cls,
        listings_df: DataFrame,
        lexicon_df: DataFrame,
        stop_words: DataFrame | None = None,
        market: Callable[[], MarketLookups] | None = None,
    ) -> FeatureModel:
        """Fit every component except the scaler on cleaned listings with an `is_train` column.

        The components are independent and each scans only its own columns, so they are fitted concurrently, along with
        `market`, which fits or loads the market lookups. If `stop_words` is None, the text SVD and area clustering
        components are omitted.
        """
        train_df = listings_df.filter("is_train")
        fitters = {
            "lexicon": partial(WordList.of, lexicon_df),
            "locations": partial(LocationEncoder.fit, train_df),
        }
        if market is not None:
            fitters["market"] = market
        if stop_words is not None:
            fitters["areas"] = partial(AreaClusters.fit, listings_df)
            fitters["text"] = lambda: TextSvdModel.fit(
                repartition_if_small(train_df, "listing_id"), WordList.of(stop_words)
            )
        return cls(
            **dict(
                zip(
                    fitters,
                    run_concurrently(listings_df.sparkSession, fitters.values()),
                )
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add features to cleaned homes, plus scaled columns if a scaler is set. Rows are transformed independently."""
        df = with_sentiment(with_row_features(df), self.lexicon)
        is_enriched = set(MARKET_FEATURES) <= set(df.columns)
        for transformer in (
            self.locations,
            None if is_enriched else self.market,
            self.areas,
            self.text,
        ):
            df = df if transformer is None else transformer.transform(df)
        if self.scaler is None:
            return df
        require_columns(
            df,
            [name for name, _, _ in self.scaler.scales.values()],
            "deriving the fitted features",
        )
        return self.scaler.transform(df)

    def save(self, path: str) -> None:
        """Save lookup tables as Parquet and the remaining parameters as JSON, overwriting any existing state."""
        spark = self.lexicon.table.sparkSession
        tables = {
            f"{column}_encoding": lookup.table
            for column, lookup in self.locations.encodings.items()
        }
        tables["lexicon"] = self.lexicon.table
        if self.text:
            tables["stop_words"] = self.text.vocabulary.stop_words.table
        writers = [partial(save_lookups, spark, tables, path)]
        if self.market:
            writers.append(partial(self.market.save, f"{path}/market"))
        run_concurrently(spark, writers)
        state = {
            "prior": self.locations.prior,
            "has_market": self.market is not None,
            "areas": self.areas and asdict(self.areas),
            "text": self.text
            and {"idf": self.text.vocabulary.idf, "axes": self.text.axes.tolist()},
            "scaler": self.scaler and self.scaler.scales,
        }
        write_json(spark, f"{path}/state.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        """Load a model written by `save`. Does not require the training data."""
        state = read_json(spark, f"{path}/state.json", "fitted feature state")

        def read_table(name: str) -> DataFrame:
            return read_parquet(
                spark, f"{path}/{name}", f"saved {name.replace('_', ' ')}"
            )

        def load_location_encoder() -> LocationEncoder:
            encodings = {
                column: LookupTable.stored(read_table(f"{column}_encoding"), [column])
                for column in LOCATION_COLUMNS
            }
            return LocationEncoder(state["prior"], encodings)

        def load_text_model() -> TextSvdModel:
            vocabulary = Vocabulary(
                WordList.of(read_table("stop_words")), state["text"]["idf"]
            )
            return TextSvdModel(
                vocabulary, np.reshape(state["text"]["axes"], (-1, len(SVD_COLUMNS)))
            )

        loaders = {
            "lexicon": lambda: WordList.of(read_table("lexicon")),
            "locations": load_location_encoder,
        }
        if state["has_market"]:
            loaders["market"] = partial(MarketLookups.load, spark, f"{path}/market")
        if state["text"]:
            loaders["text"] = load_text_model
        return cls(
            **dict(zip(loaders, run_concurrently(spark, loaders.values()))),
            areas=state["areas"] and AreaClusters(**state["areas"]),
            scaler=state["scaler"] and Scaler(state["scaler"]),
        )


def fit_features(
    listings_df: DataFrame,
    lexicon_df: DataFrame,
    stop_words: DataFrame | None = None,
    market: Callable[[], MarketLookups] | None = None,
    rank_error: float = 0.0,
    drop: tuple[str, ...] = (),
) -> tuple[FeatureModel, DataFrame]:
    """Fit a complete `FeatureModel` and return it with a DataFrame of the features and `price_tier`.

    The expensive text features are computed once and materialized; `drop` lists columns to remove before that write.
    """
    model, tiers = run_concurrently(
        listings_df.sparkSession,
        [
            partial(
                FeatureModel.fit_unscaled, listings_df, lexicon_df, stop_words, market
            ),
            partial(PriceTiers.fit, listings_df.filter("is_train"), rank_error),
        ],
    )
    unscaled_df = materialize(
        model.transform(
            tiers.transform(repartition_if_small(listings_df, "listing_id"))
        ).drop(*drop)
    )
    output_cols = {
        name: scaled_name(name) for name in get_unscaled_feature_names(unscaled_df)
    }
    scaler = Scaler.robust(unscaled_df.filter("is_train"), output_cols, rank_error)
    return replace(model, scaler=scaler), scaler.transform(unscaled_df)
