"""Pre-rollout checks: validate package configs and count the messages each would accept."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scoreflow.functions.columns import all_of
from scoreflow.functions.payloads import parse_payload
from scoreflow.models.config import ConfigError, PackageConfig


def check_package_compatibility(
    messages: DataFrame, configs: Mapping[str, str]
) -> DataFrame:
    """Return one compatibility row per package, given a mapping of package name to config JSON.

    `status` is 'ok' or the status of the config's `ConfigError`. `n_valid` counts the messages the
    package would accept, and is null for an invalid config. All packages share a single scan.
    """
    statuses, schemas = {}, {}
    for name, config_json in configs.items():
        try:
            schemas[name] = PackageConfig.from_json(config_json).record_schema()
            statuses[name] = "ok"
        except ConfigError as error:
            statuses[name] = error.status

    parsed, field_columns = _decode_fields(
        messages, [f for schema in schemas.values() for f in schema]
    )
    has_timestamp = F.col("timestamp").isNotNull()
    n_valid = {
        name: F.count_if(
            has_timestamp & all_of(field_columns[field].isNotNull() for field in schema)
        )
        for name, schema in schemas.items()
    }
    rows = [
        F.struct(
            F.lit(name), F.lit(status), F.count("*"), n_valid.get(name, F.lit(None))
        )
        for name, status in statuses.items()
    ]
    row_type = (
        "struct<package_name string, status string, n_messages bigint, n_valid bigint>"
    )
    packages = F.array(*(row.cast(row_type) for row in rows)).cast(f"array<{row_type}>")
    return parsed.agg(packages.alias("packages")).select(F.inline("packages"))


def _decode_fields(
    messages: DataFrame, fields: Iterable[StructField]
) -> tuple[DataFrame, dict[StructField, Column]]:
    """Decode `fields` in as few parses as possible. Return the DataFrame and a column per field.

    Fields are decoded independently, so packages can share a parse. An additional parse is needed
    only when packages have conflicting definitions of the same field name.
    """
    field_groups: dict[str, list[StructField]] = defaultdict(list)
    name_counts: Counter[str] = Counter()
    field_columns = {}
    for field in dict.fromkeys(fields):
        struct_name = f"parse_{name_counts[field.name.lower()]}"
        name_counts[field.name.lower()] += 1
        field_groups[struct_name].append(field)
        field_columns[field] = F.col(struct_name)[field.name]
    struct_columns = {
        name: parse_payload(F.col("value"), StructType(group))
        for name, group in field_groups.items()
    }
    return messages.withColumns(struct_columns), field_columns
