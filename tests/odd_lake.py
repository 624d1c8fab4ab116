"""Generate a small data lake covering the edge cases that the schemas allow.

All data is synthetic, including the truncated and otherwise malformed JSON.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from meteolake import columns as c
from tests.support import at, current_document, history_document, reading, write_lake

NAN, INFINITY = float("nan"), float("inf")

# (city, country, lat, lon). Includes duplicate names and coordinates, and locations at a pole or the antimeridian.
PLACES = [
    ("Alba", "Norland", 10.0, 20.0),
    ("Alba", "Surland", 10.2, 20.1),
    ("ALBA ", "Norland", 10.0, 20.0),
    ("Bah\u00eda", "Norland", 10.0, 20.0),
    ("Bahi\u0301a", "Norland", 10.4, 20.3),
    ("007", "Norland", 10.75, 20.5),
    ('a/b=c 50%, "d"', "Surland", -16.0, 179.9),
    ("Ёлка", "Surland", -16.1, -179.95),
    ("\U0001f31e", "Surland", -16.0, 180.0),
    ("\uff21", "Surland", -16.0, -180.0),
    ("Pole", "", 90.0, 0.0),
    ("Near pole", "", 89.8, 135.0),
    ("Zero", "Norland", -0.0, 0.0),
    ("Nowhere", "Norland", 999.0, 20.0),
    ("", "Norland", 10.01, 20.0),
    (" ", " ", -45.0, -70.0),
]
SPECIAL_CHARS_CONDITION = ' "Gale", \\ then\r\ncalm\n'
CONDITIONS = [
    "Clear",
    "Clear",
    "Clear ",
    "Rain",
    "Rain",
    "rain",
    "",
    SPECIAL_CHARS_CONDITION,
    "\U0001f31e",
    "\uff21",
]


def write_edge_case_lake(data_dir: Path, seed: int = 7) -> str:
    """Write the six tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    current_docs = [
        {"doc_id": n, "landed_at": _random_time(rng, "2024-03-25", 7)}
        | _random_current_document(rng)
        for n in range(900)
    ]
    return write_lake(
        data_dir,
        readings=_add_duplicates(rng, _random_readings(rng)),
        current_docs=_add_duplicates(rng, current_docs),
        history_docs=[
            {"doc_id": n, "landed_at": _random_time(rng, "2024-03-24", 4)}
            | _random_history_document(rng)
            for n in range(900)
        ],
        current_files=_files(rng, _drifted_current_document),
        history_files=_files(rng, _drifted_history_document),
        api_responses=[_random_response(rng, n) for n in range(500)],
    )


def _sample_with_anomalies(rng, normal_value, *anomalies, share=0.05):
    return rng.choice(anomalies) if rng.random() < share else normal_value


def _random_place(rng):
    return PLACES[0] if rng.random() < 1 / 3 else rng.choice(PLACES)


def _random_time(rng, start: str, days: int, step_minutes: int = 60):
    return at(start) + timedelta(
        minutes=step_minutes * rng.randrange(days * 24 * 60 // step_minutes)
    )


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_readings(rng):
    rows = []
    for _ in range(5000):
        city, country, lat, lon = _random_place(rng)
        start, days = rng.choices(
            [("2024-02-05", 55), ("2024-03-26", 3), ("1969-12-31", 2)], [20, 5, 1]
        )[0]
        observed_at = _random_time(rng, start, days, 30) + timedelta(
            microseconds=_sample_with_anomalies(rng, 0, 1, -1)
        )
        is_sensor_stuck = observed_at.day in (9, 10, 11) and rng.random() < 0.95
        row = reading(
            city,
            observed_at,
            (
                20.1
                if is_sensor_stuck
                else _sample_with_anomalies(
                    rng,
                    rng.choice([0.3, 5.0, 20.1, 21.1, 35.55]),
                    NAN,
                    INFINITY,
                    -999.0,
                    60.0,
                )
            ),
            (
                51
                if is_sensor_stuck
                else _sample_with_anomalies(
                    rng, rng.choice([3, 50, 51, 61]), -1, 255, 0, 100
                )
            ),
            region=_sample_with_anomalies(rng, "Coast", "", "Hills"),
            pais=country,
            latitud=_sample_with_anomalies(rng, lat, NAN, 10.1),
            longitud=lon,
            presion_milibares=_sample_with_anomalies(
                rng, rng.uniform(990, 1030), 0.0, -0.0, NAN, 850.0
            ),
            descripcion_clima=rng.choice(CONDITIONS),
            fecha_procesamiento_pipeline=observed_at
            + timedelta(hours=rng.choice([-49, -24, -1, 0, 0, 1, 3, 4, 100])),
            fuente_dato=_sample_with_anomalies(
                rng, rng.choice(["API", "API", "Model"]), "api", "Volunteer"
            ),
        )
        rows.append(
            row
            | {
                column: _sample_with_anomalies(rng, row[column], None, share=0.02)
                for column in row
                if column != c.LOADED_AT
            }
        )
    return [
        *rows,
        reading("Once"),
        reading("Late", "2024-03-30 10:00"),
        reading("Unscored", humidity=None),
    ]


def _inject_nulls(rng, value):
    if rng.random() < 0.02:
        return None
    if isinstance(value, dict):
        return {key: _inject_nulls(rng, child) for key, child in value.items()}
    return (
        [_inject_nulls(rng, element) for element in value]
        if isinstance(value, list)
        else value
    )


def _random_current_document(rng):
    city, country, lat, lon = _random_place(rng)
    observed_at = _random_time(rng, "2024-03-26", 3, 20)
    valid_timestamps = [
        f"{observed_at:%Y-%m-%d %H:%M}",
        f"{observed_at:%Y-%m-%d} {observed_at.hour}:{observed_at:%M}",
        f"{observed_at:%Y-%m-%dT%H:%M:%S}",
        f"{observed_at - timedelta(hours=5):%Y-%m-%dT%H:%M:%S}-05:00",
        f"{observed_at + timedelta(hours=9, minutes=30):%Y-%m-%dT%H:%M}+09:30",
    ]
    invalid_timestamps = [
        "2024-03-27 25:00",
        "2024-02-30 10:00",
        "27/03/2024 10:00",
        "2024-03-27",
        "2024",
        "pending",
        "",
    ]
    document = current_document(
        city,
        _sample_with_anomalies(
            rng, rng.choice(valid_timestamps), *invalid_timestamps, share=0.1
        ),
        rng.choice([1.005, -0.125, 20.0, 21.456, 60.004, -999.0]),
        _sample_with_anomalies(rng, 50, 255, 0),
        region=_sample_with_anomalies(rng, "Coast", "", "Hills", share=0.2),
        country=country,
        lat=lat,
        lon=lon,
    )
    document["current"]["condition"]["text"] = _sample_with_anomalies(
        rng, "Clear", *CONDITIONS, share=0.3
    )
    return {key: _inject_nulls(rng, value) for key, value in document.items()}


def _random_history_document(rng):
    city, _, lat, lon = _random_place(rng)
    observed_at = f"{_random_time(rng, '2024-03-26', 2, 30):%Y-%m-%d %H:%M:%S}{rng.choice(['', ' +0000 UTC'])}"
    document = history_document(
        city,
        _sample_with_anomalies(
            rng,
            observed_at,
            "pending",
            "2024-02-30 10:00:00",
            "2024-03-26 24:00:00",
            "2024-03-26T10:00:00",
        ),
        rng.choice([1.005, 14.5, 20.0, 291.15]),
        rng.choices(CONDITIONS, k=rng.choice([0, 1, 1, 2, 3, 6])),
        lat=lat - _sample_with_anomalies(rng, 0, 0.05, 0.2, 0.3, share=0.4),
        lon=lon,
    )
    return {key: _inject_nulls(rng, value) for key, value in document.items()}


def _drifted_current_document(rng):
    document = _random_current_document(rng) | {"extra": {"nested": [1, None, "two"]}}
    if document["current"]:
        document["current"] |= _sample_with_anomalies(
            rng, {}, {"humidity": 61.5}, {"temp_c": "n/a"}, {"temp_c": 7}, share=0.3
        )
    return document | _sample_with_anomalies(
        rng, {}, {"location": "unknown"}, {"current": [1]}, {"location": {}}, share=0.1
    )


def _drifted_history_document(rng):
    document = _random_history_document(rng) | _sample_with_anomalies(
        rng, {}, {"rain": {"1h": 0.2}}, {"alerts": [[True], []]}, share=0.3
    )
    if document["main"]:
        document["main"] |= _sample_with_anomalies(
            rng, {}, {"temp": "1.005"}, {"temp": "n/a"}, {"temp": 7}, share=0.3
        )
    return document | _sample_with_anomalies(
        rng, {}, {"main": "none"}, {"weather": "none"}, {"weather": {"main": "Rain"}}
    )


def _maybe_corrupt_text(rng, text):
    error_body = '{"error": {"code": 1}}'
    invalid_payloads = [
        "",
        " \n",
        "[]",
        "null",
        "7",
        "<html>",
        error_body,
        text[:-1],
        text[1:],
        text + "]",
        text + text,
        f"[1, {text}]",
    ]
    return _sample_with_anomalies(
        rng, text, *invalid_payloads, text.replace("1013", "10x3"), share=0.3
    )


def _files(rng, make_document):
    contents = []
    for _ in range(80):
        payload = (
            make_document(rng)
            if rng.random() < 0.5
            else [make_document(rng) for _ in range(rng.randint(1, 6))]
        )
        contents.append(
            _maybe_corrupt_text(
                rng, json.dumps(payload, indent=4, ensure_ascii=rng.random() < 0.5)
            )
        )
    return [
        {
            "file_id": n,
            "file_name": "feed/export.json",
            "landed_at": _random_time(rng, "2024-03-26", 6),
            "content": content,
        }
        for n, content in enumerate(_add_duplicates(rng, contents))
    ]


def _random_response(rng, response_id):
    run_at = _random_time(rng, "2024-03-25", 4, 240)
    attempt = rng.choice([1, 1, 2])
    return {
        "response_id": response_id,
        "place_query": ", ".join(_random_place(rng)[:2]),
        "run_at": run_at,
        "attempt": attempt,
        "fetched_at": run_at + timedelta(minutes=40 * attempt),
        "status": _sample_with_anomalies(
            rng, 200, None, 304, 399, 400, 503, 599, 600, share=0.5
        ),
        "body": _sample_with_anomalies(
            rng,
            _maybe_corrupt_text(
                rng,
                json.dumps(
                    _drifted_current_document(rng), indent=rng.choice([None, 1])
                ),
            ),
            None,
        ),
    }
