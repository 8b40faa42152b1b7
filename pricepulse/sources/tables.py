"""Typed access to the input tables stored as one Parquet dataset each."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.schemas import INPUTS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with the declared column types.

    Columns are taken by name and cast to the declared types (a no-op when
    they already match), so column pruning and filter pushdown still reach
    the Parquet scan.
    """
    schema = INPUTS[name]
    # The declared schema spares a footer read for schema inference; Parquet
    # columns are matched by name, so column order in the files is free.
    df = spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Tables:
    """Lazy handles on the input tables of one data folder.

    Each table is one DataFrame object for the life of the handle, so a
    size check of a fixed table runs once per job.  A DataFrame keeps the
    file listing it was created with, so take a new handle for each run
    over a folder whose files change.
    """

    spark: SparkSession
    tables_dir: str
    _frames: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.tables_dir, name)
            return self._frames[name]
        raise AttributeError(name)
