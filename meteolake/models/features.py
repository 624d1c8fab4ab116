"""Features shared across models. All values are finite and default to zero when unknown."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import PRESSURE_RANGE
from meteolake.functions.times import DAY_SECONDS

STANDARD_PRESSURE = 1013.25


def sun_phase() -> dict[str, Column]:
    """Encode a reading's local solar time as cosine and sine features to capture the daily cycle."""
    longitude = F.when(F.col(c.LONGITUDE).between(-180, 180), F.col(c.LONGITUDE))
    angle = math.tau * (
        F.unix_seconds(c.MEASURED_AT) % DAY_SECONDS / DAY_SECONDS + longitude / 360
    )
    return {
        "sun_cos": F.coalesce(F.cos(angle), F.lit(0.0)),
        "sun_sin": F.coalesce(F.sin(angle), F.lit(0.0)),
    }


def pressure_anomaly() -> Column:
    """Return a reading's deviation from standard atmospheric pressure, in millibars."""
    pressure = F.col(c.PRESSURE)
    return F.when(
        pressure.between(*PRESSURE_RANGE), pressure - STANDARD_PRESSURE
    ).otherwise(0.0)
