"""Property-based tests for invariants of the core jobs, using rows generated by Hypothesis."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from meteolake import columns as c
from meteolake.operators import reports
from meteolake.operators.normalize import normalize_current, normalize_history
from tests.support import (
    assert_rows_equal,
    current_document,
    create_dataframe,
    history_document,
    reading,
)

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)

READING_STRATEGY = st.builds(
    reading,
    city=st.sampled_from(["Alba", "", None]),
    time=st.sampled_from(["2024-03-04 23:59", "2024-03-05 00:00", "2024-03-06 12:00"]),
    temperature=st.integers(-30, 30).map(lambda tenths: tenths / 10),
    humidity=st.integers(0, 3),
    descripcion_clima=st.sampled_from(["Clear", "Rain"]),
)


@few_examples
@given(
    rows=st.lists(READING_STRATEGY, min_size=20, max_size=60), tasks=st.integers(1, 8)
)
def test_best_worst_days_match_exact_arithmetic_for_any_partitioning(
    spark, rows, tasks
):
    potentials_by_city = defaultdict(lambda: defaultdict(list))
    for row in rows:
        potential = Fraction(str(row[c.TEMPERATURE])) - Fraction(row[c.HUMIDITY], 10)
        potentials_by_city[row[c.CITY]][row[c.DAY], row[c.CONDITION]].append(potential)

    expected = []
    for city, daily_potentials in potentials_by_city.items():
        means = {
            key: sum(potentials) / len(potentials)
            for key, potentials in sorted(daily_potentials.items())
        }
        labels = {
            min(means, key=means.get): c.WORST_DAY,
            max(means, key=means.get): c.BEST_DAY,
        }
        expected += [
            (city, *key, label, float(means[key])) for key, label in labels.items()
        ]

    report_df = reports.best_worst_days(
        create_dataframe(spark, "readings", rows).repartition(tasks)
    )
    assert_rows_equal(
        report_df.select(c.CITY, c.DAY, c.CONDITION, c.DAY_TYPE, c.DAILY_MEAN), expected
    )


@few_examples
@given(
    st.lists(
        st.none() | st.lists(st.none() | st.text(max_size=4), max_size=4),
        min_size=5,
        max_size=20,
    )
)
def test_normalize_history_emits_one_row_per_weather_array_element(spark, arrays):
    def build_weather_array(texts):
        return texts and [
            None if text is None else {"description": text} for text in texts
        ]

    documents = [
        history_document(doc_id=doc_id, weather=build_weather_array(texts))
        for doc_id, texts in enumerate(arrays)
    ]
    silver_df = normalize_history(
        create_dataframe(spark, "history_docs", documents), keep=["doc_id"]
    ).select("doc_id", c.CONDITION)
    assert_rows_equal(
        silver_df,
        [(doc_id, text) for doc_id, texts in enumerate(arrays) for text in texts or []],
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.text(), st.decimals(-1000, 1000, places=3)),
        min_size=20,
        max_size=60,
    )
)
def test_normalize_current_keeps_rows_with_any_time_string_and_rounds_temperatures_half_up(
    spark, fields
):
    documents = [
        current_document(time=time, temperature=float(temperature))
        for time, temperature in fields
    ]
    expected = [
        (float(temperature.quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for _, temperature in fields
    ]
    assert_rows_equal(
        normalize_current(create_dataframe(spark, "current_docs", documents)).select(
            c.TEMPERATURE
        ),
        expected,
    )
