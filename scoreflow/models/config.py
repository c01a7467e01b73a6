"""A package's `config.json`: the model's input features and output labels."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Type names allowed in `input_schema`.
FEATURE_TYPES = {
    "STRING": StringType(),
    "INTEGER": IntegerType(),
    "DOUBLE": DoubleType(),
}

# Non-feature columns of a prediction.
OUTPUT_COLUMNS = ("id", "timestamp", "prediction", "prediction_label")


class PackageError(ValueError):
    """Raised when a package is missing or cannot be served."""


class ConfigError(PackageError):
    """Raised for an invalid config. `status` is 'bad_config', 'bad_type' or 'name_clash'."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class PackageConfig:
    """Maps features to type names (`input_schema`) and predictions to labels (`output_labels`)."""

    input_schema: Mapping[str, str]
    output_labels: Mapping[str | int, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, type_name in self.input_schema.items():
            if not isinstance(type_name, str) or type_name not in FEATURE_TYPES:
                raise ConfigError(
                    "bad_type",
                    f"feature {name!r} has type {type_name!r}; use {', '.join(FEATURE_TYPES)}",
                )
        for name in self.input_schema:
            if name.lower() in OUTPUT_COLUMNS:
                raise ConfigError(
                    "name_clash", f"feature {name!r} is named like an output column"
                )

    @classmethod
    def from_json(cls, text: str) -> PackageConfig:
        try:
            entries = json.loads(text)
        except ValueError as error:
            raise ConfigError(
                "bad_config", f"the config is not valid JSON: {error}"
            ) from error
        for key in ("input_schema", "output_labels"):
            if not isinstance(entries, dict) or not isinstance(entries.get(key), dict):
                raise ConfigError(
                    "bad_config", f"the config needs an object called {key}"
                )
        return cls(entries["input_schema"], entries["output_labels"])

    def to_json(self) -> str:
        entries = {
            "input_schema": dict(self.input_schema),
            "output_labels": dict(self.output_labels),
        }
        return json.dumps(entries, indent=2)

    @property
    def features(self) -> list[str]:
        return list(self.input_schema)

    @property
    def numbers(self) -> list[str]:
        """Names of the numeric (INTEGER or DOUBLE) features."""
        return [
            name
            for name, type_name in self.input_schema.items()
            if type_name != "STRING"
        ]

    @property
    def strings(self) -> list[str]:
        return [
            name
            for name, type_name in self.input_schema.items()
            if type_name == "STRING"
        ]

    @property
    def n_classes(self) -> int:
        """Number of classes for training, assuming `output_labels` has one entry per class."""
        return len(self.output_labels)

    @property
    def labels(self) -> dict[str, str | None]:
        """`output_labels` with string keys. Labels other than strings and None are JSON-encoded."""
        return {
            str(key): (
                label if label is None or isinstance(label, str) else json.dumps(label)
            )
            for key, label in self.output_labels.items()
        }

    def record_schema(self, wide_ids: bool = False) -> StructType:
        """Return the message schema: `id` (bigint if `wide_ids`, else int), then the features."""
        features = [
            StructField(name, FEATURE_TYPES[type_name])
            for name, type_name in self.input_schema.items()
        ]
        return StructType(
            [StructField("id", LongType() if wide_ids else IntegerType()), *features]
        )

    def prediction_schema(
        self, wide_ids: bool = False, prediction_type: DataType = DoubleType()
    ) -> StructType:
        """Return the schema of a published prediction, with fields in output order."""
        return (
            self.record_schema(wide_ids)
            .add("prediction", prediction_type)
            .add("timestamp", "timestamp")
            .add("prediction_label", "string")
        )
