"""Generators for small edge-case tables. All values, including the corrupted text, are synthetic.

The data is skewed: a third of the rows share one case ID, category, agency, address or timestamp. The rest mix
nulls, NaN, ties, fractional seconds, timestamps in a DST gap, and coordinates near the date line and a pole.
"""

import datetime as dt
import json
import math
import random

from caseflow.schema import CASE_TIME_COLUMNS, FEED_KEYS

PULLS = [dt.date(2026, 3, day) for day in (8, 9, 10, 12)]

_EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "Unknown",
    "Drains",
    "drains",
    "Drains ",
    "Café",
    "Café",
    "～",
    "\U0001f6a7",
]
_OPENED_TIMESTAMPS = [
    dt.datetime(1969, 12, 31, 23, 59, 59, 500000),
    dt.datetime(2020, 2, 29, 12),
    dt.datetime(2021, 12, 31, 23, 59, 59),
    dt.datetime(2022, 1, 1),
    dt.datetime(2024, 2, 10),
    dt.datetime(2024, 3, 10, 2, 30),
    dt.datetime(2024, 11, 3, 1, 30),
    dt.datetime(2025, 2, 10, 0, 5),
    dt.datetime(2025, 12, 25),
    dt.datetime(2026, 3, 8, 2, 15),
]
_TIME_DELTAS = [
    dt.timedelta(seconds=s)
    for s in (0, 0, 0.25, 1, 1800, 86400, 86400.001, 604800, 604800.001, 4e7)
]
_VALID_COORDINATES = [
    (37.77, -122.42),
    (37.7704, -122.4204),
    (37.78, -122.41),
    (-16.5, 179.9997),
    (89.9996, 10.0),
    (0.0, 0.0003),
]
_INVALID_COORDINATES = [
    (None, None),
    (37.77, None),
    (math.nan, -122.4),
    (0.0, 0.0),
    (-0.0, 0.0),
    (-122.4, 37.7),
    (math.inf, 1.0),
]
_BAD_TIMESTAMPS = [
    "",
    "pending",
    "02/10/2025",
    "2/10/2025 01:00:00 PM",
    "02/30/2025 01:00:00 PM",
    "02/10/2025 13:00:00 PM",
    "02/10/2024 01:00:00 PM\n",
    " 02/10/2024 01:00:00 PM",
    "2025-02-10T01:00:00",
    "2025-02-10T01:00:60.000",
    "2025-02-10T01:00:00.000Z",
]
_BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "<html>",
    '{"error":true}',
    "{'a':1}",
    '{"a":NaN}',
]
_BAD_IDS = [None, "", " 7", "-7", "7.0", 7.5, "1" * 19, "٧", True, [7], "7\n"]
_EDGE_CASE_NUMBERS = ["", "1e3", 1e-9, "37,7", "+3", "3.", "NaN", "-0.5", 4, True]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the records for each table, keyed by table name."""
    rng = random.Random(seed)
    archive = [
        _generate_case(rng) | {"record_id": f"{rng.getrandbits(96):024x}"}
        for _ in range(300)
    ]
    updates = _generate_updates(rng, archive)
    return {
        "case_archive": archive,
        "case_updates": updates,
        "case_store": [_generate_document(rng, case) for case in archive],
        "case_feed": [_generate_feed_line(rng, update) for update in updates],
        "feature_rows": _generate_feature_rows(rng),
    }


def _skewed_choice(rng: random.Random, hot_value, choices):
    return hot_value if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_coordinates(rng: random.Random) -> tuple:
    if rng.random() < 0.15:
        return rng.choice(_INVALID_COORDINATES)
    latitude, longitude = _skewed_choice(rng, _VALID_COORDINATES[0], _VALID_COORDINATES)
    if rng.random() < 0.3:
        return latitude, longitude
    return (
        min(90.0, latitude + rng.uniform(-6e-4, 6e-4)),
        (longitude + rng.uniform(-9e-4, 9e-4) + 180) % 360 - 180,
    )


def _generate_case(rng: random.Random) -> dict:
    opened = _skewed_choice(
        rng, _OPENED_TIMESTAMPS[7], _OPENED_TIMESTAMPS
    ) + rng.choice(_TIME_DELTAS)
    closed = rng.choice(
        [
            None,
            opened - dt.timedelta(days=2),
            *(opened + delta for delta in _TIME_DELTAS),
        ]
    )
    latitude, longitude = _generate_coordinates(rng)
    label_columns = (
        "responsible_agency",
        "category",
        "request_type",
        "neighborhood",
        "police_district",
        "source",
    )
    return {
        "case_id": _skewed_choice(rng, 7, [None] * 12 + list(range(100))),
        "opened": opened if rng.random() < 0.95 else None,
        "closed": closed,
        "updated": rng.choice([None, opened, closed]),
        "status": rng.choice([None, "Open", "Closed"]),
        "status_notes": rng.choice([None, "", 'a "quote",\r\na \\ and  ', "x" * 5000]),
        "request_details": rng.choice([None, "", "Large"]),
        "address": _skewed_choice(
            rng, "1 MAIN ST", [None, "", "No address given", "1 main st", "2 SIDE ST"]
        ),
        "supervisor_district": rng.choice(
            [None, math.nan, 0.0, -0.0, 1.0, 2.0, 2.5, 11.0, 12.0]
        ),
        "bos_2012": rng.choice([None, math.nan, 3.0]),
        "latitude": latitude,
        "longitude": longitude,
        **{
            name: _skewed_choice(rng, "Litter", [None, *_EDGE_CASE_LABELS])
            for name in label_columns
        },
    }


def _generate_updates(rng: random.Random, archive: list[dict]) -> list[dict]:
    updates = []
    for i in range(240):
        pull_date = PULLS[i * len(PULLS) // 240]
        draw = rng.random()
        if draw < 0.3:
            version = dict(rng.choice(updates if updates and draw < 0.2 else archive))
        else:
            updated = dt.datetime.combine(pull_date, dt.time()) - dt.timedelta(
                hours=rng.choice([-2.5, 1, 48, 48.001, 900])
            )
            version = _generate_case(rng) | {
                "updated": updated if rng.random() < 0.9 else None
            }
            version["case_id"] = _skewed_choice(
                rng, 7, [None] * 5 + list(range(60, 130))
            )
            if draw > 0.9:
                version[rng.choice(["opened", "closed"])] = updated
        updates.append(version | {"update_id": 10**17 + i * 3, "pull_date": pull_date})
    return updates


def _generate_timestamp_string(
    rng: random.Random, timestamp: dt.datetime | None, date_format: str = "%m/%d/%Y"
) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_BAD_TIMESTAMPS)
    if timestamp is None:
        return None
    if timestamp.microsecond or rng.random() < 0.3:
        return timestamp.isoformat(timespec="milliseconds")
    text = timestamp.strftime(f"{date_format} %I:%M:%S %p")
    return text.lower() if rng.random() < 0.2 else text


def _generate_document(rng: random.Random, case: dict) -> dict:
    return case | {
        **{
            name: _generate_timestamp_string(rng, case[name])
            for name in CASE_TIME_COLUMNS
        },
        **{
            name: _generate_timestamp_string(rng, case["updated"], "%Y/%m/%d")
            for name in ("data_as_of", "data_loaded_at")
        },
        "street": rng.choice(_EDGE_CASE_LABELS),
        "analysis_neighborhood": rng.choice(_EDGE_CASE_LABELS),
        "point": rng.choice(
            [None, {"latitude": case["latitude"], "longitude": case["longitude"]}]
        ),
        "point_geom": rng.choice([None, "POINT (1 2)"]),
        "media_url": None,
    }


def _generate_feed_line(rng: random.Random, update: dict) -> dict:
    document = _generate_document(rng, update) | {
        "point": rng.choice([None, "here", {"latitude": "37.5", "longitude": -122}])
    }
    fields = {
        key: (
            str(document[name])
            if isinstance(document[name], (int, float))
            else document[name]
        )
        for name, key in FEED_KEYS.items()
        if document[name] is not None or rng.random() < 0.3
    }
    if update["case_id"] is not None:
        fields["service_request_id"] = rng.choice(
            [update["case_id"], str(update["case_id"]), f"00{update['case_id']}"]
        )
    edge_cases = {
        "service_request_id": _BAD_IDS,
        "lat": _EDGE_CASE_NUMBERS,
        "LAT": [1],
        "a.b": [None],
        "é": [{"z": 1}],
    }
    fields |= {
        key: rng.choice(values)
        for key, values in edge_cases.items()
        if rng.random() < 0.12
    }
    payload = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    if rng.random() < 0.15:
        corrupted = [
            payload[:-9],
            f"{payload} x",
            payload * 2,
            f"{payload},{payload}",
            f"[{payload}]",
            f" {payload}\n",
        ]
        payload = rng.choice(_BAD_PAYLOADS + corrupted * 2)
    return {
        "line_id": update["update_id"],
        "pull_date": update["pull_date"],
        "payload": payload,
    }


def _generate_feature_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(200):
        calendar = [rng.choice([0, 12, 23, 24]), rng.randint(1, 7), rng.randint(1, 12)]
        year = rng.choice([2010, 2021, 2021.9, 2022, 2022.5, 2023, 2025])
        indexes = [
            rng.randint(0, 3),
            rng.randint(0, 3 if year < 2022 else 5),
            rng.randint(0, 50),
            1,
            2,
            i % 2,
        ]
        features = [
            float(x)
            for x in (37.7 + rng.random() / 10, -122.1, 3, 0, *calendar, year, *indexes)
        ]
        if rng.random() < 0.15:
            invalid_vectors = [
                [*features[:5], value, *features[6:]]
                for value in (None, math.nan, math.inf, -math.inf)
            ]
            features = rng.choice(
                [None, [], features[:8], [*features, 1.0], *invalid_vectors]
            )
        hours = rng.choice(
            [
                None,
                math.nan,
                math.inf,
                0.0,
                -1.0,
                24.0,
                9000.0,
                *[rng.expovariate(0.01)] * 20,
            ]
        )
        rows.append(
            {
                "case_id": rng.choice([None, 7, i, i]),
                "features": features,
                "resolution_hours": hours,
            }
        )
    repeated_features = [
        37.75,
        -122.1,
        3.0,
        0.0,
        9.0,
        2.0,
        5.0,
        2019.0,
        0.0,
        0.0,
        0.0,
        1.0,
        2.0,
        0.0,
    ]
    return (
        rows
        + [{"case_id": 7, "features": repeated_features, "resolution_hours": 3.5}] * 100
    )
