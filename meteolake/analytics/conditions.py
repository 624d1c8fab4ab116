"""Impact of weather conditions on energy potential."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import energy_potential, is_plausible, nine_decimals
from meteolake.operators.joins import lookup
from meteolake.operators.observations import MEAN_POTENTIAL, observations
from meteolake.sources.scratch import materialize

SHARP_DROP_THRESHOLD = 5.0


def condition_penalty(
    readings: DataFrame, drop_threshold: float = SHARP_DROP_THRESHOLD
) -> DataFrame:
    """Compute the mean deviation of potential from each place's monthly mean, by country and condition.

    ``drop_share`` is the fraction of observations more than ``drop_threshold`` below that monthly mean.
    """
    place_month_keys = [*c.PLACE, "month"]
    observed = observations(readings).select(
        *c.PLACE, F.trunc(c.DAY, "month").alias("month"), c.CONDITION, c.POTENTIAL
    )
    monthly_means = observed.groupBy(*place_month_keys).agg(
        F.avg(c.POTENTIAL).alias("normal"), F.count("*").alias("readings")
    )
    deviation = F.col(c.POTENTIAL) - F.col("normal")
    by_place = (
        lookup(observed, monthly_means, place_month_keys, counted="readings")
        .groupBy(*c.PLACE, c.CONDITION)
        .agg(
            F.count("*").alias("rows"),
            F.sum(deviation).alias("departure"),
            F.count_if(nine_decimals(deviation) < -drop_threshold).alias("drops"),
        )
    )
    return by_place.groupBy(c.COUNTRY, c.CONDITION).agg(
        F.sum("rows").alias("observations"),
        F.count("*").alias("places"),
        (F.sum("departure") / F.sum("rows")).alias("mean_departure"),
        (F.sum("drops") / F.sum("rows")).alias("drop_share"),
    )


def condition_combinations(history: DataFrame) -> DataFrame:
    """Return pairs of conditions that co-occur in history documents, with their lift and mean potential.

    Documents are pre-aggregated by distinct condition set. Pairs are then exploded from each set's
    array, once per set regardless of its document count, which avoids a self-join.
    """
    temperature = F.col("main.temp")
    humidity = F.col("main.humidity")
    potential = F.when(
        is_plausible(temperature, humidity), energy_potential(temperature, humidity)
    )
    conditions = F.sort_array(
        F.array_except("weather.description", F.array(F.lit(None).cast("string")))
    )
    condition_sets = materialize(
        history.groupBy(conditions.alias("conditions")).agg(
            F.count("*").alias("documents"),
            F.count(potential).alias("scored"),
            F.sum(potential).alias("total"),
        ),
        "condition-sets",
    ).filter(F.array_size("conditions") > 0)

    exploded = condition_sets.select(
        "*", F.posexplode("conditions").alias("position", "condition_a")
    )
    remaining_conditions = F.slice(
        "conditions", F.col("position") + 2, F.array_size("conditions")
    )
    pairs = materialize(
        exploded.withColumn("condition_b", F.explode(remaining_conditions))
        .groupBy("condition_a", "condition_b")
        .agg(
            F.sum("documents").alias("documents"),
            F.try_divide(F.sum("total"), F.sum("scored")).alias(MEAN_POTENTIAL),
        ),
        "condition-pairs",
    )
    condition_counts = exploded.groupBy("condition_a").agg(F.sum("documents"))
    for side in "ab":
        pairs = lookup(
            pairs,
            condition_counts.toDF(f"condition_{side}", f"with_{side}"),
            [f"condition_{side}"],
        )
    lift = (
        F.col("documents")
        / F.col("with_a")
        * condition_sets.agg(F.sum("documents")).scalar()
        / F.col("with_b")
    )
    return pairs.select(
        "condition_a", "condition_b", "documents", lift.alias("lift"), MEAN_POTENTIAL
    )
