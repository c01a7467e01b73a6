"""A small test data set of edge cases. All texts, keys and corrupt payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 1, 22, tzinfo=timezone.utc)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

MOOD_LABELS = {"0": "good", "1": "neutral", "2": "bad"}
TIER_LABELS = {"0": "low", "1": "mid", "2": "high"}
TEXT_FEATURES = {"clean_text": "STRING"}
FEATURES = {
    "feature_a": "STRING",
    "feature_b": "DOUBLE",
    "feature_c": "DOUBLE",
    "feature_d": "INTEGER",
}
MOOD_WORDS = [
    ["nice!", "love", "schön"],
    ["hello!", "bye!", "ねこ"],
    ["hate", "awful", "плохо"],
]

EDGE_CASE_TEXTS = [
    "",
    "   ",
    "I HATE this!",
    "This is nice!",
    "love hate",
    "NICE! é İ ΟΔΟΣ",
    "SCHÖN\tПЛОХО\r\nплохо\x0bhello!\x0cbye!",
    "love love hate",
    'a "quoted" back\\slash / \x01 \U0001f642 it\'s',
    "awful " * 5_000 + "love " * 5_001,
]
EDGE_CASE_TEXT_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"17",
    b"{}",
    b"{oops}",
    b"\x00\xfe\xff",
    b'[{"id": 1, "clean_text": "love"}]',
    b'{"id": 2, "clean_text": "cut off',
    b'{"id": 2, "clean_text": "no brace"',
    b'{"id": 2, "clean_text": "bad \\q escape"}',
    b"{'id': 3, 'clean_text': 'it\\'s \"nice!\" love'}",
    b'{"id": 4, "clean_text": "love"} and more',
    b'{"id": 5, "id": 6, "clean_text": "love", "clean_text": "hate"}',
    b'{"id": 5, "clean_text": "love", "clean_text": null}',
    b'{"id": 5, "clean_text": "love", "id": "6"}',
    b'{"id": "5", "clean_text": "love", "id": 6}',
    b'{"id": 2, "clean_text": "raw line break\n}',
    b'{"id": 2, "clean_text": {"no" "colon"}}',
    b'{"id": 7, "clean_text": "bad \xff byte hate"}',
    b'{"id": 8, "clean_text": 42, "meta": {"id": 9, "inner": NaN}}',
    b'{"id": 8, "clean_text": {"a":[true,null]}, "": null}',
    b'{"id": -2147483648, "clean_text": "hate"}',
    b'{"id": 2147483648, "clean_text": "hate"}',
    b'{"id": 9223372036854775807, "clean_text": "love"}',
    b'{"id": 9223372036854775808, "clean_text": "love"}',
    b'{"id": "0012", "clean_text": "hate"}',
    b'{"id": "-12", "clean_text": "hate"}',
    b'{"id": "12\\n", "clean_text": "hate"}',
    b'{"id": "99999999999999999999", "clean_text": "hate"}',
    b'{"id": 1.0, "clean_text": "hate"}',
    b'{"id": true, "clean_text": "hate"}',
    b'{"ID": 10, "clean_text": "hate"}',
    b'{"id": 11}',
    b'{"id": -11, "clean_text": null, "text": "love", "Clean_Text": "hate"}',
    b'{"id": "12", "cleanText": ""}',
    b'{"id": 13, "TEXT": "love"}',
]
EDGE_CASE_FEATURE_VALUES = [
    ("feature_a", '""'),
    ("feature_a", '"RED"'),
    ("feature_a", '"red "'),
    ("feature_a", "7"),
    ("feature_a", "null"),
    ("feature_a", '"raw tab\t'),
    ("feature_b", '1.5, "feature_b": true'),
    ("feature_b", '"1.5"'),
    ("feature_b", '1.5, "feature_b": "1.5"'),
    ("feature_a", "NaN"),
    ("feature_b", "1e25"),
    ("feature_b", "-400"),
    ("feature_b", "2.5e+01"),
    ("feature_c", "[1]"),
    ("feature_d", "1.5"),
    ("feature_d", "4294967295"),
    ("feature_d", "-2147483648"),
    ("id", '"3"'),
]
NON_FINITE_VALUES = [
    ("feature_b", "NaN"),
    ("feature_c", '"Infinity"'),
    ("feature_b", "-Infinity"),
]


def write_handmade_tables(folder: Path) -> None:
    rng = random.Random(5)
    text_messages = _text_messages(rng)
    tables = {
        "messages": topic_table("messages", text_messages),
        "feature_messages": topic_table("features", _feature_messages(rng)),
        "prediction_messages": topic_table("predictions", _prediction_messages(rng)),
        "error_messages": topic_table("errors", _error_messages()),
        "review_messages": topic_table("reviews", _review_messages()),
        **_record_tables(rng),
        **_model_tables(),
    }
    for name, table in tables.items():
        # The text topic is a folder of several files, and the other tables are single files.
        if name == "messages":
            (folder / "messages.parquet").mkdir()
            for index, batch in enumerate(table.to_batches(max_chunksize=100)):
                pq.write_table(
                    pa.table(batch), folder / f"messages.parquet/{index}.parquet"
                )
        else:
            pq.write_table(table, folder / f"{name}.parquet")


def topic_table(topic: str, messages: list[tuple]) -> pa.Table:
    """Distribute (key, payload, timestamp) tuples over three skewed partitions with offset gaps."""
    next_offset = {0: 0, 1: 130, 7: 950}
    rows = []
    for index, (key, payload, timestamp) in enumerate(messages):
        partition = (0, 0, 1, 7)[index % 4]
        rows.append(
            (next_offset[partition], partition, topic, key, payload, timestamp, 0)
        )
        next_offset[partition] += (
            400 if index % 37 == 36 else 2 if index % 11 == 10 else 1
        )
    return _table(
        rows,
        msg_offset=pa.int64(),
        partition_id=pa.int64(),
        topic=pa.string(),
        msg_key=pa.string(),
        value=pa.binary(),
        timestamp=TIMESTAMP_TYPE,
        timestamp_type=pa.int32(),
    )


def comment_payload(record_id: int, text: str) -> bytes:
    return json.dumps(
        {"id": record_id, "clean_text": text}, ensure_ascii=record_id % 2 == 0
    ).encode()


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def _timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def _random_sentence(rng: random.Random, mood: int) -> str:
    fillers = rng.choices(["the", "a", "thing,", f"word{rng.randrange(150)}"], k=4)
    return " ".join(
        [*rng.choices(MOOD_WORDS[mood], k=2), *fillers, rng.choice(sum(MOOD_WORDS, []))]
    )


def _text_messages(rng: random.Random) -> list[tuple]:
    keys = ["hot", "hot", "Hot", "", None, "other"]
    regular = [
        (
            rng.choice(keys),
            comment_payload(n % 3 and n, _random_sentence(rng, n % 3)),
            _timestamp_at(n * 7.3001),
        )
        for n in range(150)
    ]
    text_cases = [
        ("other", comment_payload(500 + n, text), _timestamp_at(n))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    payload_cases = [
        (keys[n % 6], payload, _timestamp_at(n * 5))
        for n, payload in enumerate(EDGE_CASE_TEXT_PAYLOADS * 2)
    ]
    retries = (
        [("hot", comment_payload(900, "love"), _timestamp_at(1))] * 60
        + regular[:9]
        + payload_cases[:4]
    )
    near_duplicates = [
        (key, comment_payload(901, "hate"), _timestamp_at(2))
        for key in ("", None, None, "null")
    ]
    timestamps = [
        None,
        _timestamp_at(-3 * 1440),
        _timestamp_at(400 * 1440),
        datetime.fromtimestamp(0, timezone.utc),
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 999_500, timezone.utc))
    timestamp_cases = [
        ("other", comment_payload(902, "awful"), timestamp) for timestamp in timestamps
    ] + [("x", None, None)]
    # A gap of exactly 30 minutes continues a burst; one millisecond more starts a new one.
    burst_timestamps = [
        _timestamp_at(0),
        _timestamp_at(30),
        _timestamp_at(60) + timedelta(milliseconds=1),
        _timestamp_at(120),
        _timestamp_at(90.5),
    ]
    bursts = [("faulty", b"{oops}", timestamp) for timestamp in burst_timestamps]
    return (
        regular
        + text_cases
        + payload_cases
        + retries
        + near_duplicates
        + timestamp_cases
        + bursts
    )


def _features(rng: random.Random) -> tuple:
    category = rng.choice(["red", "green", "blé"])
    return category, round(rng.uniform(0, 150), 2), rng.gauss(0, 1), rng.randrange(4)


def _feature_messages(rng: random.Random) -> list[tuple]:
    def build_payload(index: int, *overrides: tuple[str, str]) -> bytes:
        values = map(json.dumps, [index % 40, *_features(rng)])
        entries = {**dict(zip(["id", *FEATURES], values)), **dict(overrides)}
        return (
            "{" + ", ".join(f'"{key}": {text}' for key, text in entries.items()) + "}"
        ).encode()

    payloads = [
        build_payload(n, override) for n, override in enumerate(NON_FINITE_VALUES)
    ]
    payloads += [build_payload(n) for n in range(160)]
    payloads += [
        build_payload(n, override)
        for n, override in enumerate(EDGE_CASE_FEATURE_VALUES)
    ]
    payloads += [None, b"{}", b"[]", build_payload(1)[:-9]]
    payloads += [
        build_payload(2, override, ("id", "2.5")) for override in NON_FINITE_VALUES
    ]
    payloads += payloads[10:14]
    messages = [
        (f"sensor-{n % 3}", value, _timestamp_at(n * 20.0001))
        for n, value in enumerate(payloads)
    ]
    return messages + [(None, build_payload(5, ("feature_c", "NaN")), None)]


def _prediction_messages(rng: random.Random) -> list[tuple]:
    def build_payload(
        record_id: int, text: str, label="good", timestamp="2025-03-01T21:00:00.250Z"
    ) -> bytes:
        fields = {
            "id": record_id,
            "clean_text": text,
            "prediction": 0.0,
            "timestamp": timestamp,
        }
        return json.dumps({**fields, "prediction_label": label}).encode()

    payloads = [
        build_payload(n, _random_sentence(rng, n % 3), MOOD_LABELS[str(n % 2)])
        for n in range(100, 140)
    ]
    payloads += [build_payload(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    payloads += [
        build_payload(1, "x", label) for label in (" straße é i ", "", 5, None)
    ]
    timestamps = [
        "2025-03-02T02:30:00.250+05:30",
        "2025-03-01T21:00:00",
        "2031-01-01T00:00Z",
    ]
    timestamps += ["soon", "2025", "2025-13-01T00:00:00Z", 1740862800, None]
    payloads += [build_payload(2, "x", timestamp=timestamp) for timestamp in timestamps]
    payloads += [build_payload(4, "love")] * 5 + [
        build_payload(6, "hate", None),
        None,
        b"ping",
        b"{}",
    ]
    return [(None, value, _timestamp_at(n * 31)) for n, value in enumerate(payloads)]


def _review_messages() -> list[tuple]:
    """Build positive and negative reviews, plus one valid and one invalid neutral review."""
    reviews = [
        (
            f"shop-{n % 3}",
            comment_payload(n, MOOD_WORDS[n % 2 * 2][0]),
            _timestamp_at(n),
        )
        for n in range(240)
    ]
    reviews[8] = None, comment_payload(8, "hello!"), _timestamp_at(8)
    reviews[10] = "shop-1", comment_payload(10, "hello!"), None
    reviews[12] = reviews[14] = "shop-2", b"{oops}", _timestamp_at(12)
    return reviews


def _error_messages() -> list[tuple]:
    payloads = (
        EDGE_CASE_TEXT_PAYLOADS * 2
        + [
            comment_payload(4, "love"),
            comment_payload(4, "Love"),
            comment_payload(77, ""),
        ]
        * 3
    )
    return [
        (None, value, _timestamp_at((len(payloads) - n) // 3 * 45))
        for n, value in enumerate(payloads)
    ]


def _record_tables(rng: random.Random) -> dict[str, pa.Table]:
    comments = [
        (n, text, _timestamp_at(n * 0.0001)) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    comments += [
        (None, "love", START),
        (1, None, START),
        (1, "hate", None),
        (None, None, None),
    ]
    comments += [
        (2**31, "love", START),
        (-(2**31), "hate", START),
        (2**63 - 1, "bye!", START),
    ]

    texts = [(_random_sentence(rng, n % 3), n % 3) for n in range(120)]
    texts += [(text, 1) for text in EDGE_CASE_TEXTS * 2] + [
        (None, 0),
        ("love", None),
        ("love", -1),
    ]

    def add_label_and_target(a, b, c, d) -> tuple:
        cost = b + 9 * c + 2 * d + (20 if a == "red" else 0)
        return a, b, c, d, (cost > 50) + (cost > 110), cost

    features = [add_label_and_target(*_features(rng)) for _ in range(150)]
    features += [
        add_label_and_target("", 1.0, -0.0, 0),
        add_label_and_target("unseen", 1.0, 0.0, 0),
    ] * 5
    features += [("red", 1.0, math.nan, 1, 0, 1.0), ("red", math.inf, 0.0, 1, 0, 1.0)]
    features += [(None, 1.0, 0.0, None, 0, 1.0), ("red", None, 0.0, 1, None, None)]
    features += [("red", 1.0, 0.0, 1, -1, math.nan)]

    amounts = [
        -math.inf,
        -3.0,
        -0.0,
        9.999,
        10.0,
        99.999,
        100.0,
        math.inf,
        math.nan,
        None,
    ]
    # This local time falls in the daylight saving gap of the test session's time zone.
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 123456)
    events = [
        (n % 4, dst_gap_time, "buy", amount) for n, amount in enumerate(amounts * 2)
    ]
    events += [
        (2**40, dst_gap_time, "", 5.0),
        (5, None, "buy", 5.0),
        (6, dst_gap_time, None, 5.0),
    ]

    def add_id_and_fold(rows: list[tuple]) -> list[tuple]:
        return [(3 * n, *row, n % 5) for n, row in enumerate(rows)]

    float64, int32 = pa.float64(), pa.int32()
    return {
        "source_comments": _table(
            comments, id=pa.int64(), clean_text=pa.string(), created_at=TIMESTAMP_TYPE
        ),
        "labeled_comments": _table(
            add_id_and_fold(texts),
            example_id=pa.int64(),
            clean_text=pa.string(),
            label=int32,
            fold=int32,
        ),
        "labeled_features": _table(
            add_id_and_fold(features),
            example_id=pa.int64(),
            feature_a=pa.string(),
            feature_b=float64,
            feature_c=float64,
            feature_d=int32,
            label=int32,
            target=float64,
            fold=int32,
        ),
        "events": _table(
            events,
            event_id=pa.int64(),
            ts=pa.timestamp("us"),
            event_type=pa.string(),
            value=float64,
        ),
    }


def _model_tables() -> dict[str, pa.Table]:
    def build_config(features: dict, labels: object) -> str:
        return json.dumps({"input_schema": features, "output_labels": labels})

    star_labels = {"0": 5, "02": "one ★", "-1": "void", "1.0": "half"}
    packages = [
        ("mood_v1", "text_classifier", build_config(TEXT_FEATURES, MOOD_LABELS)),
        ("mood_v2", "text_classifier", build_config(TEXT_FEATURES, MOOD_LABELS)),
        ("mood_plain", "text_classifier", build_config(TEXT_FEATURES, {})),
        ("mood_stars", "text_classifier", build_config(TEXT_FEATURES, star_labels)),
        ("tier_v1", "classifier", build_config(FEATURES, TIER_LABELS)),
        (
            "tier_slim",
            "classifier",
            build_config({"feature_c": "DOUBLE", "feature_b": "DOUBLE"}, TIER_LABELS),
        ),
        ("cost_v1", "regressor", build_config(FEATURES, {})),
        ("no_features", "regressor", build_config({}, {})),
        ("other_case", "text_classifier", build_config({"Clean_Text": "STRING"}, {})),
        ("other_type", "regressor", build_config({"feature_b": "INTEGER"}, {})),
        (
            "odd_names",
            "regressor",
            build_config({"value": "DOUBLE", "a.b `c`": "STRING"}, {}),
        ),
        ("cut_off", "regressor", build_config(TEXT_FEATURES, {})[:-3]),
        ("a_list", "regressor", "[]"),
        ("no_labels", "regressor", build_config(TEXT_FEATURES, None)),
        ("lower_type", "regressor", build_config({"ID": "STRING", "x": "string"}, {})),
        ("nested_type", "regressor", build_config({"x": ["STRING"]}, {})),
        ("clash", "regressor", build_config({"Prediction_Label": "STRING"}, {})),
    ]

    weights = []
    for name in ("mood_v1", "mood_v2", "mood_plain", "mood_stars"):
        for index, words in enumerate(MOOD_WORDS):
            weights.append((name, index, "", "", 0.25 if index == 1 else 0.0))
            vocabulary = (
                [*words, "thing,"] if name == "mood_v2" and index == 2 else words
            )
            weights += [(name, index, "clean_text", word, 1.0) for word in vocabulary]
        weights.append((name, 0, "clean_text", "the", 0.0))
    base_weights = {"": 0.5, "feature_b": 0.031, "feature_c": 0.9, "feature_d": 0.2}
    for index, sign in enumerate([-1, 0, 1]):
        tier_weights = {**base_weights, "": -2.5 - sign}
        weights += [
            ("tier_v1", index, name, "", sign * w) for name, w in tier_weights.items()
        ]
        weights += [
            ("tier_v1", index, "feature_a", term, sign * 0.7) for term in ("red", "blé")
        ]
        weights.append(("tier_slim", index, "feature_c", "", -1.0 * sign))
    weights += [
        ("cost_v1", 0, name, "", 29 * weight) for name, weight in base_weights.items()
    ]
    weights.append(("cost_v1", 0, "feature_a", "blé", -40.1))

    string_type = pa.string()
    return {
        "model_packages": _table(
            packages, package_name=string_type, kind=string_type, config=string_type
        ),
        "model_weights": _table(
            weights,
            package_name=string_type,
            class_index=pa.int32(),
            feature=string_type,
            term=string_type,
            weight=pa.float64(),
        ),
    }
