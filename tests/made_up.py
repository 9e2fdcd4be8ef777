"""Test data builders. All events, sessions and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sessionscore.functions.scoring import ACTIONS, BUCKETS
from sessionscore.sources.recorded import table_path
from sessionscore.sources.schemas import BRONZE, EVENT_FIELDS, RECORDED_SCHEMAS, VECTORS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def timestamp_at(clock: str) -> datetime:
    """Return a naive UTC datetime for the given time of day on 2024-01-01."""
    return datetime.fromisoformat(f"2024-01-01 {clock}")


def event(clock, session="s", kind="view", product="101", price="10.00") -> tuple:
    """Build a raw event at the given time of day on 2024-01-01."""
    return (f"2024-01-01 {clock} UTC", kind, product, price, session)


def make_revision(
    clock, session, batch_id, score=0.1, depth=1, cart_value=0.0, written_at=None
) -> tuple:
    """Build a changelog row with the bucket and action derived from its score."""
    bucket_index = (score >= 0.4) + (score >= 0.7)
    start = timestamp_at(clock)
    decision = (start, start + timedelta(minutes=1), session, cart_value, depth, score)
    return (
        *decision,
        BUCKETS[bucket_index],
        ACTIONS[bucket_index],
        timestamp_at(written_at or clock),
        batch_id,
    )


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: list[tuple], schema: str = BRONZE) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def vector_table(spark: SparkSession, vectors: dict) -> DataFrame:
    return table(
        spark, [(word, list(vector)) for word, vector in vectors.items()], VECTORS
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, RECORDED_SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


def json_line(raw_event: tuple) -> str:
    return json.dumps(dict(zip(EVENT_FIELDS, raw_event)))


class FileFeed:
    """A streaming source directory that tests populate one file at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: str = BRONZE):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = 0
        Path(path).mkdir(parents=True)

    def _add_file(self, write_fn) -> None:
        self._files += 1
        temp_path = Path(self.path, "_unfinished")
        write_fn(temp_path)
        temp_path.rename(Path(self.path, f"file-{self._files}"))

    def add(self, *rows: tuple) -> None:
        self._add_file(
            lambda path: pq.write_table(arrow_table(rows, self.schema), path)
        )

    def add_lines(self, *lines: str) -> None:
        self._add_file(lambda path: path.write_text("\n".join(lines), encoding="utf-8"))

    def add_json(self, *raw_events: tuple) -> None:
        self.add_lines(*map(json_line, raw_events))

    def stream(self, **options) -> DataFrame:
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.path)
        )


_PRODUCTS = [str(product_id) for product_id in range(100, 140)]
_EDGE_CASE_PRODUCTS = [
    None,
    "",
    "101.0",
    " 101",
    "0101",
    "bon-café",
    "～",
    "\U0001f600",
]
_EDGE_CASE_SESSIONS = [None, None, "", "S1", "s1 ", "séance", "x" * 1200]
_EDGE_CASE_EVENT_TYPES = [None, "", "Cart", "cart ", "PURCHASE", "wishlist"]
_EDGE_CASE_PRICES = [
    None,
    "",
    "NaN",
    "n/a",
    "12,50",
    "€9.99",
    " 7.25 ",
    "-30.5",
    "1.2e2",
    "0",
    "+4",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "nan",
    "2024-02-30 10:00:00 UTC",
    "2024-03-10 05:00:00",
    "2024-03-10 05:00:00.5 UTC",
    "2024-3-10 05:00:00 UTC",
    "2024-03-10 25:00:00 UTC",
    "2000-01-01 00:00:07 UTC",
    "1969-12-31 23:59:59 UTC",
    "1900-01-01 00:00:00 UTC",
]

# The generated time range spans the start of DST in the test session's time zone.
_START = datetime(2024, 3, 10, 4, tzinfo=UTC)


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _generate_session_id(rng: random.Random) -> str | None:
    session_id = "shared" if rng.random() < 1 / 3 else f"s{rng.randrange(90)}"
    return _maybe_edge_case(rng, session_id, _EDGE_CASE_SESSIONS)


def _generate_events(
    rng: random.Random, count: int, timestamps: list[datetime]
) -> list[tuple]:
    """Generate events on a coarse time grid so that ties and exact boundary values are common."""
    events = []
    for _ in range(count):
        event_type = rng.choices(
            ["view", "cart", "purchase", "remove_from_cart"], [12, 5, 1, 1]
        )[0]
        product = "100" if rng.random() < 1 / 3 else rng.choice(_PRODUCTS)
        raw_event = (
            _maybe_edge_case(
                rng, f"{rng.choice(timestamps):%Y-%m-%d %H:%M:%S} UTC", _EDGE_CASE_TIMES
            ),
            _maybe_edge_case(rng, event_type, _EDGE_CASE_EVENT_TYPES),
            _maybe_edge_case(rng, product, _EDGE_CASE_PRODUCTS),
            _maybe_edge_case(rng, f"{rng.uniform(1, 400):.2f}", _EDGE_CASE_PRICES),
            _generate_session_id(rng),
        )
        events += [raw_event] * rng.choices([1, 2, 60], [400, 20, 1])[0]
    return events


def _generate_deliveries(rng: random.Random, events_per_delivery: int) -> list[tuple]:
    """Generate events with a delivery ID and arrival time. Deliveries overlap in event time."""
    events = []
    for hour, delivery_id in enumerate([1, 2, 5]):
        end = _START + timedelta(hours=hour + 1)
        timestamps = [
            end - timedelta(minutes=m, seconds=s)
            for m in range(0, 90, 5)
            for s in (0, 1, 60)
        ]
        for raw_event in _generate_events(rng, events_per_delivery, timestamps):
            events.append(
                (
                    *raw_event,
                    delivery_id,
                    end + timedelta(seconds=rng.choice([0, 0.25])),
                )
            )
    return events


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for line_number, (*raw_event, delivery_id, _) in enumerate(
        _generate_deliveries(rng, 200), start=1
    ):
        line = json_line(raw_event)
        edge_cases = [
            *("", " \t", "not json", "null", "{}", "[]", "17"),
            *(line[:-9], f"{line} trailing", line + line, f"[{line}]", f"  {line} "),
            line.replace('"100"', "100"),
            line.replace('"100"', "100.0"),
            line.replace("event_type", "Event_Type"),
            line[:-1] + ', "device": {"price": 1, "product_id": [2]}}',
        ]
        payload = rng.choice(edge_cases) if rng.random() < 0.25 else line
        lines.append(
            (
                f"file-{delivery_id}-{line_number // 50}",
                line_number,
                delivery_id,
                payload,
            )
        )
    return lines


def _generate_decision_log(rng: random.Random) -> list[tuple]:
    revisions = {}
    for _ in range(900):
        minute = rng.choice([-1440, 0, 1440]) + 10 * rng.randrange(12)
        start = _START + timedelta(minutes=minute)
        session = _generate_session_id(rng)
        batch_id = 5000 + minute + 5 * rng.randrange(5)
        boundary_score = rng.choice(
            [0.0, 0.07, 0.1, 0.29, 0.3, 0.3999, 0.4, 0.57, 0.6999, 0.7, 1.0]
        )
        score = boundary_score if rng.random() < 0.2 else round(rng.random() ** 6, 4)
        bucket_index = _maybe_edge_case(rng, (score >= 0.4) + (score >= 0.7), [0, 1, 2])
        revisions[start, session, batch_id] = (
            *(start, start + timedelta(minutes=1), session),
            *(
                round(rng.uniform(0, 300), 2),
                rng.randrange(1, 70),
                score,
                BUCKETS[bucket_index],
            ),
            _maybe_edge_case(rng, ACTIONS[bucket_index], ACTIONS),
            _START + timedelta(minutes=(batch_id - 5000) // 10 * 10),
            batch_id,
        )
    return [
        row
        for row in revisions.values()
        for _ in range(_maybe_edge_case(rng, 1, [2, 2, 2, 15]))
    ]


def _generate_outcomes(rng: random.Random) -> list[tuple]:
    outcomes = []
    for outcome_id in range(330):
        occurred_at = _START + timedelta(minutes=10 * rng.randrange(24))
        outcome_type = _maybe_edge_case(
            rng, rng.choice(["purchase", "opened", "expired"]), [None, "Purchase"]
        )
        revenue = _maybe_edge_case(rng, round(rng.uniform(5, 90), 2), [None])
        reported_at = occurred_at + timedelta(hours=rng.randrange(100))
        outcome = (
            outcome_id,
            _generate_session_id(rng),
            outcome_type,
            _maybe_edge_case(rng, occurred_at, [None]),
            revenue,
            reported_at,
        )
        outcomes += [outcome] * _maybe_edge_case(rng, 1, [2])
    return outcomes


def _generate_experiment_arms(rng: random.Random) -> list[tuple]:
    experiments = {
        "offer": ["control", "a", "b"],
        "mail": ["control", "c"],
        "uncontrolled": ["d"],
    }
    assignments = []
    for _ in range(220):
        experiment = rng.choice(list(experiments))
        arm = _maybe_edge_case(rng, rng.choice(experiments[experiment]), [None])
        assigned_at = _START + timedelta(minutes=10 * rng.randrange(12))
        assignments += [
            (_generate_session_id(rng), experiment, arm, assigned_at)
        ] * _maybe_edge_case(rng, 1, [2])
    return assignments


def _vectors(rng: random.Random, words: list[str]) -> list[tuple]:
    vectors = {word: [rng.gauss(0, 0.15) for _ in range(32)] for word in words}
    vectors["110"] = [0.0] * 32
    vectors["111"] = vectors["112"]
    vectors["113"] = [2 * component for component in vectors["112"]]
    return list(vectors.items())


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all recorded tables with nulls, malformed values, ties, duplicates and key skew.

    One session accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    timestamps = [
        _START + timedelta(days=d, seconds=s)
        for d in (-3, 0)
        for s in range(0, 600, 20)
    ]
    categories = [
        None,
        "",
        "pots, pans",
        'screens.27"',
        "back\\slash",
        "茶器",
        " padded ",
        "a\nb",
    ]
    return {
        "event_history": [
            (*raw_event, rng.choice(categories), rng.choice(categories))
            for raw_event in _generate_events(
                rng, 1300, [*timestamps, _START + timedelta(days=5000)]
            )
        ],
        "stream_events": _generate_deliveries(rng, 500),
        "feed_lines": _generate_feed_lines(rng),
        "product_vectors": _vectors(
            rng, [*_PRODUCTS[:30], "bon-café", "\U0001f600", "～"]
        ),
        "candidate_vectors": _vectors(rng, ["100", *_PRODUCTS[5:35]]),
        "model_weights": [
            ("v1", 0.03, 0.004, -2.6),
            ("v2", 0.06, 0.003, -2.8),
            ("v3", 0.05, 0.001, -1.0),
        ],
        "decision_log": _generate_decision_log(rng),
        "action_outcomes": _generate_outcomes(rng),
        "experiment_arms": _generate_experiment_arms(rng),
    }
