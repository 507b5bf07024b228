"""Row filters: the feedback-loop guard and the numeric gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsroll.functions.readings import parse_reading
from obsroll.functions.series import has_service_tag
from obsroll.schema import NUMERIC_TYPE, SERVICE_NAME


def drop_derived(observations: DataFrame, service: str = SERVICE_NAME) -> DataFrame:
    """Drop the job's own output read back: rows whose cid contains the service
    name. Rows without a cid cannot be keyed and are dropped as well."""
    cid = F.col("cid")
    return observations.where(cid.isNotNull() & ~has_service_tag(cid, service))


def numeric_only(observations: DataFrame) -> DataFrame:
    """Keep rows typed exactly ``Number`` (row by row) and add ``v``, the
    reading as a double (null when the text is not a number)."""
    return observations.where(F.col("dataType") == F.lit(NUMERIC_TYPE)).withColumn("v", parse_reading(F.col("value")))


def rollup_input(observations: DataFrame, service: str = SERVICE_NAME, time_col: str = "on") -> DataFrame:
    """The rows that are summarised: raw (not own output), numeric, timed and
    readable. Adds ``v``. Far times stay: windows are integers."""
    rows = numeric_only(drop_derived(observations, service))
    t = F.col(time_col)
    return rows.where(t.isNotNull() & F.col("v").isNotNull())
