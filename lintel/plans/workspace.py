"""The output folder that jobs use to share tables, models and reports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lintel.plans.processed import ProcessedTable
from lintel.sources.tables import read_table, write_table
from lintel.support.parallel import run_concurrently
from lintel.support.storage import exists

LOG = logging.getLogger("lintel")
MAX_LOGGED_ROWS = 20


def log_table(title: str, df: DataFrame) -> None:
    """Log the first rows of `df`. Triggers a Spark action only if INFO logging is enabled."""
    if LOG.isEnabledFor(logging.INFO):
        LOG.info(
            "%s\n%s", title, df.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False)
        )


@dataclass(frozen=True)
class Workspace:
    """Stores large Parquet tables in `tables/`, fitted state in `models/` and small CSV files in `reports/`."""

    spark: SparkSession
    root: str

    @property
    def processed(self) -> ProcessedTable:
        """The processed table, with one row per clean listing. Each job adds its own columns."""
        return ProcessedTable(self.spark, self.table_path("processed"))

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def is_complete(self, path: str) -> bool:
        """Return whether the table or report at `path` has a `_SUCCESS` marker."""
        return exists(self.spark, f"{path}/_SUCCESS")

    def write_table(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table of any size and return the stored table."""
        return write_table(df, self.table_path(name), file_format)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report of bounded size as a single CSV file, sorted by `position` if present, and return it."""
        df = df.repartition(1)
        if "position" in df.columns:
            df = df.sortWithinPartitions("position")
        stored_df = write_table(df, self.report_path(name), "csv")
        log_table(name, stored_df)
        return stored_df

    def write_reports(
        self, report_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Compute and write independent reports concurrently."""
        write_tasks = [
            lambda name=name: self.write_report(name, report_builders[name]())
            for name in report_builders
        ]
        return dict(zip(report_builders, run_concurrently(self.spark, write_tasks)))

    def read_report(self, name: str, schema: str) -> DataFrame | None:
        """Read a report, or return None if it is missing or incomplete."""
        path = self.report_path(name)
        return (
            read_table(self.spark, path, schema, "csv")
            if self.is_complete(path)
            else None
        )
