"""Series ids: the service tag and derived series names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_service_tag(cid: Column, service: str) -> Column:
    """True when a series id contains the service name anywhere (case-sensitive).

    This is how the job recognises its own output read back from the topic.
    A raw series whose id merely contains the name is caught too.
    """
    if not service:
        raise ValueError("service name must be non-empty; an empty tag would match every series")
    return cid.contains(service)


def derived_id(cid: Column, service: str, stat: Column, unit: Column) -> Column:
    """``<cid>.<service>.<STAT>.<unit>``, the id a derived series is published under."""
    return F.concat_ws(".", cid, F.lit(service), stat, unit)
