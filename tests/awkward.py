"""A small synthetic archive of edge cases that commonly break queries.

Keys are skewed: one vessel, voyage, port and notice each account for about a third of their table.
Timestamps fall on a coarse grid or a microsecond off it, so that ties and exact window boundaries are
common, and some fall in the daylight saving gap. Every nullable column has nulls, and some rows are
duplicated.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from tests.support import ts, write_archive

PORTS = [
    ("HUB", "Grande Écluse", -17.8, 179.97),
    ("TWIN", "Harbour", -17.8, 179.97),
    ("EAST", "Harbour", -17.8, -179.9),
    ("POLE", "HUB", 89.95, 10.0),
    ("Dup", None, 0.0, 0.0),
    ("DUP ", "", 91.0, 0.0),
    ("LOST", "Lost, at Sea", None, None),
    ("IDLE", "Idle", 45.0, 45.0),
]
TERMS = [
    ("fog", "weather"),
    ("ice", "weather"),
    ("ice", "congestion"),
    ("queue", "congestion"),
    ("audit", "inspection"),
    ("gearbox", "mechanical"),
    ("tariff", "customs"),
    ("grève", "strike"),
    ("picket", "strike"),
    ("Berth", "congestion"),
    ("pilot", "other"),
]
SENTENCES = [
    "Fog and ICE close the fairway.",
    "A queue, a long queue!",
    "Is it a GRÈVE?",
    "The picket stays. ",
    "Waves of 4.4 m.\r\n",
    "An audit\nof the gearbox",
    "Tariff: 港口 туман…",
    "Berth 7 has a pilot.",
]


def write_awkward_archive(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def sample_skewed(values: list):
        return maybe_null(values[0] if rng.random() < 0.33 else rng.choice(values))

    def generate_event_time() -> datetime:
        start = rng.choice([ts("2025-03-09 02:30"), ts("2025-04-25"), ts("2025-05-26")])
        jitter_us = rng.choice([0, 0, 0, 1, -1, 600_000_000, 1_200_000_000])
        return start + timedelta(hours=12 * rng.randrange(18), microseconds=jitter_us)

    def generate_load_time() -> datetime:
        days = [
            "03-09",
            "03-20",
            "04-01",
            "04-28",
            "05-01",
            "05-15",
            "05-25",
            "05-28",
            "05-31",
        ]
        return ts(f"2025-{rng.choice(days)}")

    def generate_payload(time_key: str, fields: dict) -> tuple:
        event_time = generate_event_time()
        raw_timestamp = rng.choice(
            [str(event_time)] * 6
            + [event_time.isoformat() + "+02:00", "2025-02-30", "1970-01-01"]
        )
        record = {
            key: maybe_null(value)
            for key, value in {**fields, time_key: raw_timestamp}.items()
        }
        payload = json.dumps(record)
        malformed = [
            None,
            "7",
            '"x"',
            "[1]",
            "null",
            "{}",
            payload + " x",
            payload[:-1] + f', "{time_key}": 1}}',
        ]
        lag = timedelta(minutes=rng.choice([-5, 0, 15, 20, 24 * 60, 24 * 60 + 5]))
        return (
            rng.choice(malformed) if rng.random() < 0.05 else payload
        ), event_time.replace(microsecond=0) + lag

    def sample_measurement(*values):
        return rng.choice([*values * 4, str(values[0]), "4,5", "", "NaN", True, [1]])

    def with_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 10)

    vessels = [f"15000000{i}" for i in range(6)] + [""]
    voyages = [f"V{i:03d}" for i in range(400)]
    ports = [code for code, *_ in PORTS[:-1]] + [
        "hub",
        " EAST",
        "HARBOUR",
        "GRANDE ÉCLUSE",
        "dup",
        "",
    ]
    doc_ids = [f"N{i:02d}" for i in range(90)]
    coordinates = [
        (-17.8, 179.99),
        (-17.8, -179.99),
        (-17.75, -179.9),
        (89.97, -170),
        (-0.1, 0.05),
        (91, 181),
    ]

    def generate_position() -> tuple:
        latitude, longitude = rng.choice(coordinates)
        fields = {
            "vessel_mmsi": sample_skewed([*vessels, 150000001]),
            "vessel_name": rng.choice(
                ["Alba", "ALBA ", "Ærø", f"Z{rng.randrange(50)}", f"Ω{rng.random()}"]
            ),
            "latitude": sample_measurement(latitude),
            "longitude": longitude,
            "speed_knots": sample_measurement(0, 12.5, 102.3, -1),
            "nav_status": rng.choice(
                ["at anchor", " At Anchor ", "underway", "UNDERWAY", "moored"]
            ),
            "receiver": {"id": 1},
        }
        return generate_payload("position_ts", fields)

    def generate_observation() -> tuple:
        fields = {
            "voyage_id": sample_skewed(voyages),
            "wind_speed_knots": sample_measurement(5.5, 70, -99.5),
            "wave_height_m": sample_measurement(0, 1.5, 9.75, 14, -1),
            "condition": rng.choice(["calm", "rough", "storm"]),
        }
        return generate_payload("observed_at", fields)

    def generate_schedule() -> tuple:
        scheduled_arrival = generate_event_time()
        actual_arrival = rng.choice(
            [
                None,
                *(
                    scheduled_arrival + timedelta(hours=hours)
                    for hours in (-60, 0, 0.5, 12, 36)
                ),
            ]
        )
        return (
            *map(sample_skewed, (voyages, vessels, ports, ports)),
            maybe_null(scheduled_arrival),
            actual_arrival,
            generate_load_time(),
        )

    def generate_text() -> str | None:
        return maybe_null(" ".join(rng.choices(SENTENCES, k=rng.randrange(5))))

    def generate_vector() -> list[float] | None:
        angle = 0.4 * rng.randrange(8)
        values = np.zeros(768)
        values[:2] = np.array([np.cos(angle), np.sin(angle)]) * rng.choice([1, 1, 3])
        invalid_vectors = [
            None,
            [0.0] * 768,
            [1.0] * 384,
            [None, *values[1:]],
            [float("nan"), *values[1:]],
        ]
        return rng.choice(invalid_vectors) if rng.random() < 0.15 else list(values)

    notices = [
        (
            sample_skewed(doc_ids),
            sample_skewed(ports),
            generate_text(),
            maybe_null(generate_event_time()),
            generate_load_time(),
        )
        for _ in range(200)
    ]
    notices.append(
        ("STRIKE", "POLE", "A picket.", ts("2025-07-01"), generate_load_time())
    )
    media = [
        (
            "a.jpg",
            sample_skewed(["u", "U"]),
            sample_skewed([" IMAGE/JPEG", "jpg", ""]),
            sample_skewed([2**40, 0, -1]),
        )
        for _ in range(30)
    ]
    return write_archive(
        folder,
        ais_positions=with_duplicates([generate_position() for _ in range(1500)]),
        weather_reports=with_duplicates([generate_observation() for _ in range(800)]),
        vessel_schedules=with_duplicates([generate_schedule() for _ in range(900)]),
        port_notices=with_duplicates(notices),
        media_files=media,
        port_directory=PORTS,
        delay_terms=TERMS,
        notice_vectors=with_duplicates(
            [(doc_id, generate_vector()) for doc_id in [*doc_ids, "unknown"]]
        ),
        saved_searches=[(i, generate_text(), generate_vector()) for i in range(12)],
    )
