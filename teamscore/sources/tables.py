"""Reading the archive's tables.

Every table is one Parquet dataset ``<path>/<name>.parquet`` (a file or a folder
of files). The readers are lazy: filters and projections applied later reach the
Parquet scan, so a report that needs two columns of ``scores`` reads two columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from teamscore.sources.schemas import PLAYER_SCHEMAS, SCHEMAS


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` under the archive folder ``path``."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema((SCHEMAS | PLAYER_SCHEMAS)[name]).parquet(table_path(path, name))


@dataclass(frozen=True)
class Tables:
    """The six tables that scoring reads, as lazy DataFrames."""

    tournaments: DataFrame
    scores: DataFrame
    matches: DataFrame
    tabvp: DataFrame
    changes: DataFrame
    ledger: DataFrame

    def with_(self, **tables: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. a filtered ``scores``."""
        return replace(self, **tables)


def read_tables(spark: SparkSession, path: str) -> Tables:
    """Scan the tables that scoring reads from the archive at ``path``."""
    return Tables(**{name: read_table(spark, path, name) for name in SCHEMAS})
