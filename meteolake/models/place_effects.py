"""Two-way fixed effects model for comparing places that reported on different days.

Least squares decomposes each daily mean into a place effect and a country-day effect. A place effect
is the place's unadjusted mean minus the mean of its day effects, so the place effects can be eliminated.
This leaves one equation per country and day, regardless of the number of places:

    sum over the day's places of (day effect - mean day effect of the place)
        = sum over the day's places of (daily mean - unadjusted mean of the place)

The system is solved for all countries at once with matrix-free preconditioned conjugate gradients.
Each iteration scans the places and shuffles one row per country and day. The iteration count barely depends
on the length of the date range, because the preconditioner corrects both per-day errors and slow drift.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.operators.components import with_component
from meteolake.operators.joins import lookup
from meteolake.operators.observations import MEAN_POTENTIAL, daily_means
from meteolake.sources.scratch import materialize

# The next correction only estimates the remaining error, so tighten the requested accuracy by this factor.
_SAFETY_FACTOR = 1e-3
# Minimum tolerance: corrections cannot get much smaller than this in double precision.
_EPSILON = 1e-12

_COUNTRY_SLOT = [c.COUNTRY, "slot"]


def adjusted_potential(readings: DataFrame, accuracy: float = 1e-3) -> DataFrame:
    """Return each place's mean daily potential, both unadjusted and adjusted for day effects.

    Day effects have zero mean within each connected component of places linked by shared days.
    Adjusted values are within ``accuracy`` of the exact solution.
    """
    daily = materialize(daily_means(readings), "daily")
    # A slot is a day's zero-based index within its country, so a country's values fit in one array.
    day_index = F.row_number().over(Window.partitionBy(c.COUNTRY).orderBy(c.DAY)) - 1
    calendar = (
        daily.groupBy(c.COUNTRY, c.DAY)
        .agg(F.count("*").alias("places"))
        .withColumn("slot", day_index)
    )
    series = materialize(
        lookup(daily, calendar, [c.COUNTRY, c.DAY], counted="places")
        .groupBy(*c.PLACE)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", MEAN_POTENTIAL))).alias(
                "days"
            ),
            F.avg(MEAN_POTENTIAL).alias("plain_potential"),
            F.avg("slot").alias("mean_slot"),
        ),
        "place-series",
    )
    effects = _centre_effects(
        _solve_effects(series, max(accuracy * _SAFETY_FACTOR, _EPSILON)), series
    )
    return _with_place_mean(series, effects, "effect").select(
        *c.PLACE,
        F.size("days").cast("long").alias("observed_days"),
        "plain_potential",
        (F.col("plain_potential") - F.col("mean")).alias("adjusted_potential"),
    )


def _solve_effects(series: DataFrame, tolerance: float) -> DataFrame:
    """Solve the linear system for the ``effect`` of each country and slot."""
    reverse_window = Window.partitionBy(c.COUNTRY).orderBy(F.desc("slot"))
    state = (
        series.select(
            c.COUNTRY,
            "plain_potential",
            "mean_slot",
            F.size("days").alias("length"),
            F.inline("days"),
        )
        .groupBy(*_COUNTRY_SLOT)
        .agg(
            F.count("*").alias("places"),
            F.sum(1 / F.col("length")).alias("place_shares"),
            F.sum(F.col("slot") - F.col("mean_slot")).alias("leverage"),
            F.sum(F.col(MEAN_POTENTIAL) - F.col("plain_potential")).alias("residual"),
        )
        .withColumns(
            {"stiffness": F.sum("leverage").over(reverse_window), "effect": F.lit(0.0)}
        )
        .transform(_with_correction)
        .withColumn("direction", F.col("correction"))
    )
    state = materialize(state, "effects")
    while not state.filter(F.abs("correction") > tolerance).isEmpty():
        state = materialize(_conjugate_step(state, series, tolerance), "effects")
    return state


def _with_correction(state: DataFrame) -> DataFrame:
    """Add ``correction``, the preconditioned residual: a diagonal term plus a drift term across days.

    It estimates each effect's remaining error. The drift term models the days as a weighted path graph.
    ``stiffness`` is the weight of the edge before a day: how strongly the places spanning that edge couple
    later days to earlier ones. It is at least 0.5, or 0 if no place spans the edge.
    """
    country_window = Window.partitionBy(c.COUNTRY)
    residual = F.col("residual")
    suffix_sum = F.sum(residual).over(country_window.orderBy(F.desc("slot")))
    df = state.withColumn(
        "stretch",
        F.when(F.col("stiffness") > 0.25, suffix_sum / F.col("stiffness")).otherwise(
            0.0
        ),
    )
    drift = F.sum("stretch").over(country_window.orderBy("slot"))
    return df.withColumn("correction", residual / F.col("places") + drift).drop(
        "stretch"
    )


def _conjugate_step(state: DataFrame, series: DataFrame, tolerance: float) -> DataFrame:
    """Update each day's ``effect``, ``residual`` and ``direction``. Converged countries keep their effects."""
    direction, residual, correction = map(
        F.col, ("direction", "residual", "correction")
    )
    place_means = _with_place_mean(series, state, "direction").select(
        c.COUNTRY, "mean", F.inline("days")
    )
    matvec = F.col("places") * direction - F.col("means")
    country_window = Window.partitionBy(c.COUNTRY)
    norm = F.sum(residual * correction).over(country_window)
    is_unconverged = F.max(F.abs(correction)).over(country_window) > tolerance
    step_size = F.when(
        is_unconverged, norm / F.sum(direction * matvec).over(country_window)
    ).otherwise(0.0)
    return (
        state.join(
            place_means.groupBy(*_COUNTRY_SLOT).agg(F.sum("mean").alias("means")),
            _COUNTRY_SLOT,
        )
        .withColumns({"length": step_size, "last_norm": F.when(is_unconverged, norm)})
        .withColumn("effect", F.col("effect") + F.col("length") * direction)
        .withColumn("residual", residual - F.col("length") * matvec)
        .transform(_with_correction)
        .withColumn(
            "direction",
            correction + F.coalesce(norm / F.col("last_norm"), F.lit(0.0)) * direction,
        )
        .select(*state.columns)
    )


def _with_place_mean(
    series: DataFrame, state: DataFrame, value_column: str
) -> DataFrame:
    """Add ``mean``, the average of the state's ``value_column`` over the days on which each place reported."""
    vectors = state.groupBy(c.COUNTRY).agg(
        F.sort_array(F.collect_list(F.struct("slot", value_column)))[
            value_column
        ].alias("vector"),
        F.sum("place_shares").alias("places"),
    )
    total = F.aggregate(
        "days", F.lit(0.0), lambda acc, day: acc + F.col("vector")[day["slot"]]
    )
    return lookup(series, vectors, [c.COUNTRY], counted="places").withColumn(
        "mean", total / F.size("days")
    )


def _centre_effects(effects: DataFrame, series: DataFrame) -> DataFrame:
    """Centre the effects to zero mean within each connected component of days linked by shared places."""
    days = materialize(
        effects.withColumn("node", F.monotonically_increasing_id()), "days"
    )
    slots = F.col("days.slot")
    slot_pairs = F.zip_with(
        slots,
        F.slice(slots, 2, F.size(slots)),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")),
    )
    edges = series.select(c.COUNTRY, F.inline(slot_pairs)).distinct()
    for end in "ab":
        edges = edges.join(
            days.select(*_COUNTRY_SLOT, "node").toDF(c.COUNTRY, end, f"node_{end}"),
            [c.COUNTRY, end],
        )
    centred_effect = F.col("effect") - F.avg("effect").over(
        Window.partitionBy("component")
    )
    return with_component(days, "node", edges.select("node_a", "node_b")).withColumn(
        "effect", centred_effect
    )
