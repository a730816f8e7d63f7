"""Run clock: Brasília wall-clock time of a run, without zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brasília has kept UTC-3 all year since 2019.
BRASILIA_OFFSET_SECONDS = 3 * 3600

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def brasilia_wall_clock(instant: Column) -> Column:
    """``instant`` (a zoned TIMESTAMP) minus three hours, whole seconds, as NTZ.

    Built from epoch seconds, so the session time zone plays no part.
    """
    seconds = F.unix_seconds(instant) - F.lit(BRASILIA_OFFSET_SECONDS)
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
