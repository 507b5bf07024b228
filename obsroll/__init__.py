"""obsroll: downsampling of sensor observation streams on Apache Spark.

Raw sensor readings (observations) arrive as JSON on a message topic. The
library decodes them, quarantines what it cannot use, drops its own earlier
output, and summarises every numeric series per minute and per hour of event
time (AVG, SUM, MIN, MAX, COUNT). Results are published back as derived
observations in the input's own format, so raw and summarised series share one
topic. Everything is expressed with DataFrame operations, so the same
functions serve batch jobs over landed tables and Structured Streaming jobs
over the live topic.
"""

from obsroll.schema import (
    OBSERVATION_SCHEMA,
    SERVICE_NAME,
    STATS,
    UNITS,
)

__all__ = ["OBSERVATION_SCHEMA", "SERVICE_NAME", "STATS", "UNITS"]
