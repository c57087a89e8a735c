"""A small adversarial snapshot. All data, including the corrupt records, is synthetic.

A third of the rows share one zone, driver, batch or event. Timestamps are coarse-grained, so ties
and exact boundaries are common, and numeric values include NaN, infinity, zero and half cents.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from farelake.plans.queries import BULK_REPLAY_PATH
from farelake.schemas import GOLD_METRICS, TRIP_FIELDS
from farelake.sources.snapshot import BRONZE_PREFIX, TABLES
from tests import rows

LOOKALIKE_ZONES = ["Hub", "hub", "Hub ", "", "Caf\u00e9", "Cafe\u0301"]
ZONES = [*LOOKALIKE_ZONES, "\uff5e", "\U0001f695", "Quay", "Mill"]
BATCHES = [rows.batch(batch_number) for batch_number in range(12)]
INVALID_BATCH_NAMES = [
    "",
    "old/batch_20240201_080000.jsonl",
    "a\\batch_20240201_080000.jsonl",
    "batch_20240201_080000.csv",
    "Batch_20240201_080000.jsonl",
    "batch_20240201_08000.jsonl",
    "batch_20240201_080000\n.jsonl",
    "batch_20230229_080000.jsonl",
    "batch_00000101_000000.jsonl",
    "batch_20240201_240000.jsonl",
    "batch_20240201_235960.jsonl",
]
BLANK_LINES = ["", " \t\r", "\ufeff"]
MALFORMED_LINES = [
    *BLANK_LINES,
    "null",
    "[1]",
    '{"event_id": "cut',
    "{}",
    '{"event_id": "x"} y',
]
FAILURE_REASONS = [None, "", "Timeout: 12 s", "Timeout: 7 s\nat 3", "a\r\n", "\uff11"]
BAD_TEXTS = ["", "n/a", "1,5", "0x10", "1d", " 3 ", "NaN"]
BAD_VALUES = [*BAD_TEXTS, None, 0, -1, 0.9, 4.9, 2**32 + 2, True, [1]]

# Spark's built-in readers skip these names as hidden files.
HIDDEN_BATCHES = ["_late", ".x"]

# Producer sentinels for "unknown". In UTC they fall in years 0 and 10000, outside Python's range.
SENTINEL_TIMESTAMPS = {
    "Dawn": "0001-01-01T00:00:00+05:30",
    "Dusk": "9999-12-31T23:59:59-05:00",
}


def write_snapshot(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write the tables as a Parquet snapshot. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            rows.arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return output_dir


class AdversarialDataGenerator:
    """Generates the snapshot tables deterministically from a seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        silver = self._silver()
        attempts = [self._attempt(attempt_number) for attempt_number in range(400)]
        return {
            "silver_trips": silver + self._placeholder_trips(),
            "bronze_lines": self._lines(silver),
            "bronze_listing": self._listing(),
            "trip_events": self._with_copies([self._event() for _ in range(60)]),
            "quarantine_trips": self._with_copies([self._reject() for _ in range(40)]),
            "published_metrics": self._with_copies(self._published(silver)),
            "batch_audit": self._with_copies([self._audit() for _ in range(150)]),
            "batch_attempts": attempts,
            "attempt_starts": self._with_copies([self._start() for _ in range(80)]),
            "attempt_outcomes": self._with_copies(
                [self._outcome() for _ in range(200)]
            ),
        }

    def _any(self, *options):
        return self._random.choice(options)

    def _mostly(self, default, *alternatives, odds=0.05):
        return self._any(*alternatives) if self._random.random() < odds else default

    def _skewed(self, options):
        return self._mostly(self._any(*options), options[0], odds=1 / 3)

    def _with_copies(self, records: list[dict]) -> list[dict]:
        return (
            records
            + self._random.choices(records, k=10)
            + records[:1] * (len(records) // 2)
        )

    def _time(self) -> datetime:
        day = datetime(
            2024, 2, self._any(1, 14, 20, 21, 21, 22, 22, 23, 28, 29), tzinfo=UTC
        )
        minutes = self._any(-90, -30, 0, 30, 60, 120, 150, 180, 720, 1319, 1320, 1410)
        seconds = self._mostly(0, 1e-6, 30, 60, 60.000001, 120, -1e-6, odds=0.5)
        return day + timedelta(minutes=minutes, seconds=seconds)

    def _trip(self, event_id: str) -> dict:
        trip = rows.trip(event_id, event_timestamp=self._time(), pickup_zone="Hub")
        if self._random.random() < 1 / 3:
            return trip
        edge_values = (math.nan, math.inf, -math.inf, 0.0, -3.005, 0.0000005)
        return trip | {
            "pickup_zone": self._skewed(ZONES),
            "dropoff_zone": self._any(*ZONES, "Dead End"),
            "distance_km": self._mostly(
                self._any(1.005, 2.5, 7.77, 12.0), *edge_values
            ),
            "duration_min": self._mostly(
                self._any(1, 30, 30, 60, 90), 0, -5, 1440, 9000, odds=0.1
            ),
            "fare_inr": self._mostly(
                round(self._random.uniform(20, 400), 3), *edge_values, 5000.0
            ),
            "passenger_count": self._mostly(self._any(1, 2, 4), 0, 5),
            "payment_method": self._any("Wallet", "wallet", "", None),
            "vehicle_type": self._skewed(["Standard", "Van", "", None]),
            "driver_id": self._skewed(
                ["DRV_00000", None, "", *[f"DRV_{n}" for n in range(14)]]
            ),
            "batch_id": self._skewed([*BATCHES, None, ""]),
        }

    def _event_id(self) -> str:
        return self._mostly(f"e{self._random.randrange(1500)}", "", "E1", "e1 ")

    def _silver(self) -> list[dict]:
        records = []
        for _ in range(900):
            trip = self._trip(self._event_id())
            event_date = self._mostly(trip["event_timestamp"], self._time()).date()
            records.append(
                trip | {"ingestion_timestamp": self._time(), "event_date": event_date}
            )
        return self._with_copies(records)

    def _placeholder_trips(self) -> list[dict]:
        records = []
        for zone, timestamp in SENTINEL_TIMESTAMPS.items():
            seconds = int(datetime.fromisoformat(timestamp).timestamp())
            time_fields = {
                "event_timestamp": seconds * 10**6,
                "event_date": seconds // 86_400,
            }
            records.append(
                rows.stored(f"stored at {zone}", pickup_zone=zone) | time_fields
            )
        return records

    def _line(self, silver: list[dict]) -> str:
        source = self._mostly(
            self._trip(self._event_id()), self._any(*silver), odds=0.2
        )
        trip = {field: source[field] for field in TRIP_FIELDS}
        event_time = trip["event_timestamp"]
        trip["event_timestamp"] = self._mostly(
            event_time,
            event_time.astimezone(timezone(timedelta(hours=5, minutes=30))),
            f"{event_time:%Y-%m-%d}",
            f"{event_time:%Y-%m-%d %H:%M}",
            f"{event_time:%Y-%m-%dT%H:%M}Z",
            "2024-02-30T00:00:00Z",
            odds=0.3,
        )
        if self._random.random() < 0.25:
            trip[self._any(*TRIP_FIELDS)] = self._any(*BAD_VALUES)
        extra = self._mostly(
            {}, {"note": 'a "b" \\'}, {"Fare_inr": {"fare_inr": 1}}, {"": False}
        )
        line = rows.line(**trip, **extra)
        return self._mostly(
            line, f"\ufeff{line}", f" {line}\r", *MALFORMED_LINES, odds=0.1
        )

    def _lines(self, silver: list[dict]) -> list[dict]:
        paths = [BULK_REPLAY_PATH, *[self._path(batch) for batch in BATCHES[6:]]]
        records = [
            {"path": self._skewed(paths), "raw_line": self._line(silver)}
            for _ in range(700)
        ]
        records[0] = {
            "path": BULK_REPLAY_PATH,
            "raw_line": rows.line("sent again and again"),
        }
        records.append({"path": self._path(BATCHES[5]), "raw_line": " "})
        records.append({"path": self._path(BATCHES[4]), "raw_line": rows.line("alone")})
        for name in HIDDEN_BATCHES:
            records.append({"path": self._path(name), "raw_line": rows.line(name)})
        for zone, timestamp in SENTINEL_TIMESTAMPS.items():
            for event_id in (f"sent at {zone}", f"stored at {zone}"):
                line = rows.line(
                    event_id, pickup_zone=zone, event_timestamp=timestamp, fare_inr=70
                )
                records.append({"path": BULK_REPLAY_PATH, "raw_line": line})
        return [
            row | {"line_no": n}
            for n, row in enumerate(self._with_copies(records), start=1)
        ]

    def _path(self, batch_id: str) -> str:
        return f"{BRONZE_PREFIX}{batch_id}.jsonl"

    def _listing(self) -> list[dict]:
        paths = [self._path(rows.batch(batch_number)) for batch_number in range(1, 120)]
        paths += [
            BULK_REPLAY_PATH,
            "elsewhere",
            *[BRONZE_PREFIX + name for name in INVALID_BATCH_NAMES],
        ]
        return [{"path": path, "landed_at": self._time()} for path in paths]

    def _event(self) -> dict:
        event = self._trip(self._event_id()) | {self._any(*TRIP_FIELDS): None}
        text = self._any(
            'line\nbreak\r "quoted" \\ \u2028 \U0001f695 \x00', "\ufeff", "NaN", ""
        )
        invalid_ids = ("", "../up", "batch_99999999_999999")
        batch_id = self._mostly(self._skewed(BATCHES[:3]), *invalid_ids, odds=0.2)
        return event | {"payment_method": text, "batch_id": batch_id}

    def _reject(self) -> dict:
        trip = self._trip(self._mostly(self._event_id(), None, odds=1 / 3))
        event_date = self._any(trip["event_timestamp"].date(), None)
        ingestion_fields = {"ingestion_timestamp": rows.START, "event_date": event_date}
        return trip | ingestion_fields | {"source_batch_id": self._skewed(BATCHES[:8])}

    def _published(self, silver: list[dict]) -> list[dict]:
        groups = {}
        for row in silver:
            groups.setdefault((row["event_date"], row["pickup_zone"]), []).append(row)
        records = [
            {"trip_count": 1},
            {"event_date": date(2023, 1, 1), "pickup_zone": "Gone"},
        ]
        for (day, zone), trips in groups.items():
            row = {"event_date": day, "pickup_zone": zone} | self._nearly_right_metrics(
                trips
            )
            null_override = self._mostly({}, *[{name: None} for name in row], odds=0.1)
            records += [row | null_override] * self._any(0, 1, 1)
        return records

    def _nearly_right_metrics(self, trips: list[dict]) -> dict:
        measures = ("fare_inr", "distance_km", "duration_min")
        sums = [sum(trip[name] for trip in trips) for name in measures]
        metrics = [
            round(metric, 2) + self._mostly(0, 0.01, -0.01, 0.02, odds=0.2)
            for metric in (sums[0], *[total / len(trips) for total in sums])
        ]
        return dict(zip(GOLD_METRICS, [len(trips), *metrics], strict=True))

    def _ledger_batch(self, num_batches: int) -> str:
        return self._skewed(
            [rows.batch(batch_number) for batch_number in range(num_batches)]
        )

    def _audit(self) -> dict:
        edge_case_counts = ((0, 0, 0, 0), (-1, 0, 0, 0), (9, 8, 2, 7), (10, 8, 2, 9))
        counts = self._mostly((10, 8, 2, 7), *edge_case_counts, odds=0.4)
        status = self._any(
            "SUCCESS", "success", "SUCCESS_WITH_REJECTIONS", "FAILED", "SUCCESS\n"
        )
        return rows.audit(self._ledger_batch(90), status, counts, self._time())

    def _attempt(self, attempt_number: int) -> dict:
        started_at = self._time()
        minutes = self._any(
            None, 0, -30, 0.5, 30, 30, 60, 120, self._random.uniform(0, 9)
        )
        return rows.attempt(
            f"a{attempt_number}",
            self._ledger_batch(60),
            self._any(
                "SUCCESS", "SUCCESS", "FAILED", "FAILED", "FAILED", "RUNNING", "failed"
            ),
            started_at,
            finished_at=(
                None if minutes is None else started_at + timedelta(minutes=minutes)
            ),
            failure_reason=self._any(*FAILURE_REASONS),
        )

    def _start(self) -> dict:
        file_name = self._mostly(
            f"{self._any(*BATCHES)}.jsonl", *INVALID_BATCH_NAMES, odds=0.2
        )
        return {
            "attempt_id": f"a{self._random.randrange(380, 440)}",
            "path": BRONZE_PREFIX + file_name,
            "started_at": self._any(rows.START, self._time()),
        }

    def _outcome(self) -> dict:
        return {
            "attempt_id": f"a{self._random.randrange(340, 460)}",
            "status": self._any("SUCCESS", "FAILED", "FAILED", "RUNNING"),
            "finished_at": self._any(rows.START, self._time()),
            "error_type": self._any(None, "", "OSError"),
            "error_message": self._any(None, "lost", "\U0001f695" * 4100),
        }
