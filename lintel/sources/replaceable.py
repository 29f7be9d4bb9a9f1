"""A versioned Parquet table that can be safely overwritten with data derived from itself."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.errors import MissingInputError
from lintel.sources.tables import read_table, write_table
from lintel.support.storage import read_json, write_json

_VERSION_DIRS = ("even", "odd")


@dataclass(frozen=True)
class ReplaceableTable:
    """A table whose versions alternate between two directories and are committed by writing a marker file.

    Spark cannot overwrite files it is reading, and a failed job must leave the previous version intact. A derived
    table can set `basis` to its upstream table's version, and is treated as missing unless the stored `basis` matches.
    """

    spark: SparkSession
    path: str
    description: str
    basis: int | None = None

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_DIRS[version % 2]}"

    def _latest(self) -> dict | None:
        markers = []
        for version_dir in _VERSION_DIRS:
            try:
                markers.append(
                    read_json(
                        self.spark,
                        f"{self.path}/{version_dir}/_version.json",
                        self.description,
                    )
                )
            except MissingInputError:
                continue
        return max(markers, key=lambda marker: marker["version"], default=None)

    def version(self) -> int | None:
        """Return the latest committed version number, or None if the table is missing or stale."""
        latest = self._latest()
        return latest["version"] if latest and latest["basis"] == self.basis else None

    def exists(self) -> bool:
        return self.version() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        latest = self._latest()
        if latest is None or latest["basis"] != self.basis:
            raise MissingInputError(f"{self.description} not found at {self.path}")
        return read_table(
            self.spark,
            self._folder(latest["version"]),
            StructType.fromJson(latest["schema"]),
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Commit `rows`, which may derive from `read()`, as the new version and return the written table."""
        latest = self._latest()
        version = latest["version"] + 1 if latest else 0
        written_df = write_table(rows, self._folder(version))
        marker = {
            "version": version,
            "basis": self.basis,
            "schema": written_df.schema.jsonValue(),
        }
        write_json(self.spark, f"{self._folder(version)}/_version.json", marker)
        return written_df
