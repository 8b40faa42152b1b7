"""Tables that several steps read, written once to the shared work area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricepulse.session import fresh_folder


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read back.

    Later steps read the stored rows, so nothing before them runs again, also
    when an executor is lost, and Spark knows the table's size.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
