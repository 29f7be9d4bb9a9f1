"""The processed table: text and features written once, plus a narrow results table updated by downstream stages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lintel.operators import opportunities, scoring
from lintel.sources.replaceable import ReplaceableTable

# Listing columns used by scoring, reports and charts. Denormalized into the results table to avoid a join.
REPORTED_COLUMNS = (
    "listing_id",
    "is_train",
    "price_value",
    "beds",
    "baths",
    "lot_size_value",
    "lot_size_sqft",
    "latitude",
    "longitude",
    "is_new_construction",
    "luxury_score",
    "amenities_score",
    "hoa_value",
    "sentiment_score",
    "geo_cluster",
    "geo_desirability",
)
RESULT_COLUMNS = (
    "predicted_log",
    "predicted_price",
    *scoring.RESULT_COLUMNS,
    *opportunities.RESULT_COLUMNS,
)


@dataclass(frozen=True)
class ProcessedTable:
    """Features and results with one row per clean listing. Rebuilding the features invalidates the results."""

    spark: SparkSession
    path: str

    @property
    def _features(self) -> ReplaceableTable:
        return ReplaceableTable(
            self.spark,
            f"{self.path}/features",
            "the processed table (build features first)",
        )

    @property
    def _results(self) -> ReplaceableTable:
        return ReplaceableTable(
            self.spark,
            f"{self.path}/results",
            "the results",
            basis=self._features.version(),
        )

    def features(self) -> DataFrame:
        """Read the feature table as originally built."""
        return self._features.read()

    def results(self) -> DataFrame:
        """Read the reported columns and any current results. Cheaper than `read()` for scores and pricing gaps."""
        return (
            self._results.read()
            if self._results.exists()
            else _select_reported_columns(self.features())
        )

    def read(self) -> DataFrame:
        """Read the features joined with any current results."""
        if not self._results.exists():
            return self.features()
        results_df = self._results.read().drop(*REPORTED_COLUMNS[1:])
        return self.features().drop(*RESULT_COLUMNS).join(results_df, "listing_id")

    def replace(self, table: DataFrame) -> DataFrame:
        """Overwrite the features, invalidating all results, and return the stored table."""
        return self._features.replace(table)

    def replace_results(self, df: DataFrame) -> DataFrame:
        """Overwrite the results table with the reported and result columns of `df`, and return `results()`."""
        return self._results.replace(_select_reported_columns(df))


def _select_reported_columns(df: DataFrame) -> DataFrame:
    return df.select(
        [name for name in (*REPORTED_COLUMNS, *RESULT_COLUMNS) if name in df.columns]
    )
