"""Wind energy analysis. Reads the raw files because silver drops the current feed's wind fields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.functions.json_text import parse_json_documents
from meteolake.functions.times import parse_timestamp
from meteolake.operators.normalize import city_name, has_reading_key
from meteolake.operators.ranking import get_latest_records

# Kilograms per cubic metre, at sea level and 15 degrees Celsius.
AIR_DENSITY = 1.225
WIND_RANGE_KPH = (0, 400)

_KPH_PER_MPS = 3.6
_WIND_DOCUMENT_SCHEMA = schemas.struct(
    location=schemas.struct(name=schemas.STRING, country=schemas.STRING),
    current=schemas.struct(
        last_updated=schemas.STRING, wind_kph=schemas.DOUBLE, wind_degree=schemas.DOUBLE
    ),
)


def wind_potential(raw_files: DataFrame, num_sectors: int = 8) -> DataFrame:
    """Compute mean wind speed, power density in watts per square metre and energy share per place and direction.

    Sectors are numbered clockwise from 0, which is centred on north. Documents are deduplicated by place and time,
    keeping the latest arrival, then filtered to plausible speeds and directions. ``energy_share`` is null for a
    place whose wind speed is always zero.
    """
    arrival_order = ["landed_at", "file_id", "position"]
    parsed = F.posexplode(
        parse_json_documents(F.col("content"), _WIND_DOCUMENT_SCHEMA)
    ).alias("position", "document")
    documents = raw_files.select("landed_at", "file_id", parsed).select(
        *arrival_order, "document.*"
    )
    readings = documents.select(
        city_name(F.col("location.name")).alias(c.CITY),
        F.col("location.country").alias(c.COUNTRY),
        parse_timestamp(F.col("current.last_updated")).alias(c.MEASURED_AT),
        "current.wind_kph",
        "current.wind_degree",
        *arrival_order,
    )
    speed = F.col("wind_kph")
    direction = F.col("wind_degree")
    sector = (F.floor(direction / (360 / num_sectors) + 0.5) % num_sectors).cast("int")
    power_density = AIR_DENSITY / 2 * (speed / _KPH_PER_MPS) ** 3
    energy = F.col("observations") * F.col("mean_power")
    return (
        get_latest_records(
            readings.filter(has_reading_key()), [*c.PLACE, c.MEASURED_AT], arrival_order
        )
        .filter(speed.between(*WIND_RANGE_KPH) & direction.between(0, 360))
        .groupBy(*c.PLACE, sector.alias("sector"))
        .agg(
            F.count("*").alias("observations"),
            F.avg(speed).alias("mean_wind_kph"),
            F.avg(power_density).alias("mean_power"),
        )
        .withColumn(
            "energy_share",
            F.try_divide(energy, F.sum(energy).over(Window.partitionBy(*c.PLACE))),
        )
    )
