"""Pure-Python reference for row-by-row decoding and scoring. Shares no code with the library."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

TEXT_FIELDS = {"id": "INTEGER", "clean_text": "STRING"}

_STRING_LITERAL = re.compile(r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'""", re.DOTALL)
_ESCAPE_OR_QUOTE = re.compile(r'\\.|"', re.DOTALL)


def parse_json_object(payload: bytes | None) -> dict | None:
    """Parse a JSON object, allowing single quotes and trailing text. Return None if invalid."""

    def to_double_quoted(literal: re.Match) -> str:
        replacements = {"\\'": "'", '"': '\\"'}
        body = _ESCAPE_OR_QUOTE.sub(
            lambda m: replacements.get(m[0], m[0]), literal[0][1:-1]
        )
        return f'"{body}"'

    if payload is None:
        return None
    text = _STRING_LITERAL.sub(to_double_quoted, payload.decode("utf-8", "replace"))
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact_json(value) -> str:
    """Serialise to compact JSON, with upper-case hex digits in Unicode escapes to match Spark."""
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return re.sub(
        r"\\(?:u(\w{4})|.)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
    )


def typed(value, type_name: str):
    if value is None:
        return None
    if type_name == "STRING":
        return value if isinstance(value, str) else compact_json(value)
    if type_name == "DOUBLE":
        is_number = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_number else None
    limit = 2**31 if type_name == "INTEGER" else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def parse_timestamp(text) -> datetime | None:
    if not isinstance(text, str) or "T" not in text:
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def iso_millis(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def truncate_to_millis(timestamp: datetime) -> datetime:
    return timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000)


def tokens(text: str) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\f\r]+", text.lower())


def softmax(scores: list[float]) -> list[float]:
    exp_scores = [math.exp(score - max(scores)) for score in scores]
    return [value / sum(exp_scores) for value in exp_scores]


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


class ReferenceModel:
    """A linear model built from a package's rows in `model_packages` and `model_weights`."""

    def __init__(self, package_row: SimpleNamespace, weights: list[SimpleNamespace]):
        config = json.loads(package_row.config)
        self.kind = package_row.kind
        self.features = config["input_schema"]
        self.fields = {"id": "INTEGER", **self.features}
        self.labels = config["output_labels"]
        self.weights = {(w.class_index, w.feature, w.term): w.weight for w in weights}
        self.terms = {w.term for w in weights} - {""}
        self.classes = range(max(w.class_index for w in weights) + 1)

    def scores(self, record) -> list[float]:
        inputs = [("", "", 1)]
        for name, type_name in self.features.items():
            if type_name != "STRING":
                inputs.append((name, "", getattr(record, name)))
        for name, type_name in self.features.items():
            if type_name == "STRING":
                value = getattr(record, name)
                terms = tokens(value) if self.kind == "text_classifier" else [value]
                inputs += [(name, term, 1) for term in terms]
        scores = [0.0 for _ in self.classes]
        for feature, term, feature_value in inputs:
            for index in self.classes:
                scores[index] += (
                    self.weights.get((index, feature, term), 0.0) * feature_value
                )
        return scores

    def predict(self, record) -> SimpleNamespace:
        """Return a copy of `record` with `scores`, `prediction` and `prediction_label` set."""
        scores = self.scores(record)
        prediction = (
            scores[0] if self.kind == "regressor" else float(scores.index(max(scores)))
        )
        labels_by_index = {
            int(key): str(label) for key, label in self.labels.items() if key.isdigit()
        }
        label = labels_by_index.get(prediction) if self.labels else str(prediction)
        outputs = {
            "scores": scores,
            "prediction": prediction,
            "prediction_label": label,
        }
        return SimpleNamespace(**{**vars(record), **outputs})


class DataSet:
    """Reads a folder of Parquet tables into Python objects."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @cache
    def rows(self, table: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    @cache
    def model(self, name: str) -> ReferenceModel:
        (package_row,) = [
            row for row in self.rows("model_packages") if row.package_name == name
        ]
        return ReferenceModel(
            package_row,
            [w for w in self.rows("model_weights") if w.package_name == name],
        )

    def decoded(
        self, table: str, fields: dict[str, str] = TEXT_FIELDS
    ) -> list[SimpleNamespace]:
        """Decode messages, adding fields, `at` (partition, offset), `entries`, `valid` and `finite`."""
        return [_decode(message, fields) for message in self.rows(table)]

    @cache
    def served(self, table: str, package: str) -> list[SimpleNamespace]:
        """Return each message with an `ok` flag, its `output` topic and, if ok, its prediction."""
        model, results = self.model(package), []
        for m in self.decoded(table, model.fields):
            m.ok = m.valid and m.finite
            m.output = "predictions" if m.ok else "errors"
            m.raw_value, m.published_id = (None, m.id) if m.ok else (m.value, None)
            m.prediction = m.prediction_label = None
            results.append(model.predict(m) if m.ok else m)
        return results

    def predicted(
        self, table: str = "messages", package: str = "mood_v1"
    ) -> list[SimpleNamespace]:
        return [message for message in self.served(table, package) if message.ok]

    def labelled_comments(self) -> list[SimpleNamespace]:
        rows = self.rows("labeled_comments")
        return [
            row for row in rows if row.clean_text is not None and row.label in (0, 1, 2)
        ]


def _decode(message: SimpleNamespace, fields: dict[str, str]) -> SimpleNamespace:
    entries = parse_json_object(message.value)
    values = {
        name: typed((entries or {}).get(name), dtype) for name, dtype in fields.items()
    }
    return SimpleNamespace(
        **{**values, **vars(message)},
        at=(message.partition_id, message.msg_offset),
        day=message.timestamp and message.timestamp.date(),
        entries=entries,
        complete=None not in values.values(),
        valid=None not in values.values() and message.timestamp is not None,
        finite=all(
            math.isfinite(value)
            for value in values.values()
            if isinstance(value, float)
        ),
    )
