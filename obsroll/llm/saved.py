"""Keep an intermediate result in the shared folder, so later steps read it from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsroll.session import scratch_path


def saved(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """``df`` written once as a table under ``spark.checkpoint.dir`` and read back.

    The result has no lineage: it is computed once however often it is read, and
    losing an executor loses none of it. ``options`` are the Parquet writer's.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
