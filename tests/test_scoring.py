"""Tests for decoding, validation, scoring and label mapping. All payloads are synthetic."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoreflow import (
    FolderTopic,
    ModelFailure,
    NonFinite,
    PackageConfig,
    PackageError,
    Scorer,
    ScoringOptions,
    WeightCatalog,
    bands,
    row_function,
)
from scoreflow.operators.decode import decode_messages, flatten, origin
from scoreflow.sinks.topics import prediction_messages
from tests.brute_force import parse_json_object, typed
from tests.builders import (
    KEYWORD_RULE,
    keyword_package,
    message,
    message_frame,
    payload_frame,
    sql_package,
)
from tests.compare import assert_rows, collect_rows, physical_plan
from tests.handmade import START, comment_payload

MIXED_FEATURES = {"t": "STRING", "x": "DOUBLE"}


def label_predictions(
    spark, predictions: list, labels=None, data_type="DOUBLE", **options
) -> list:
    """Return the label for each prediction, or 'rejected' if the scorer drops the row."""
    package = sql_package(
        "SELECT *, x AS prediction FROM __THIS__", {"x": data_type}, labels or {}
    )
    payloads = [
        json.dumps({"id": n, "x": x}).encode() for n, x in enumerate(predictions)
    ]
    scorer = Scorer(spark, package, ScoringOptions(**options))
    scored = scorer.predict(payload_frame(spark, *payloads))
    labels_by_id = {row.id: row.prediction_label for row in collect_rows(scored)}
    return [
        labels_by_id.get(record_id, "rejected") for record_id in range(len(predictions))
    ]


def test_scoring_requires_only_value_and_timestamp_columns(spark):
    payloads = [
        "{'id': 1, 'clean_text': 'good morning'}",
        "{'id': 2, 'clean_text': 'we hate queues'}",
        "{'id': 3, 'clean_text': 'what a nice day'}",
        "{nonsense}",
        "{'id': 5, 'clean_text': 'never closed}",
    ]
    rows = [(99, payload, "2024-05-06") for payload in payloads]
    df = spark.createDataFrame(rows, "id int, value string, timestamp string")
    predictions, dead_letters = Scorer(spark, keyword_package()).route(df)
    assert_rows(
        flatten(predictions, []),
        "id int, clean_text string, prediction double, timestamp string, prediction_label string",
        [
            (1, "good morning", 1.0, "2024-05-06", "neutral"),
            (2, "we hate queues", 2.0, "2024-05-06", "bad"),
            (3, "what a nice day", 0.0, "2024-05-06", "good"),
        ],
    )
    assert_rows(
        dead_letters.select("value"),
        "value string",
        [(value,) for value in payloads[3:]],
    )


json_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**32), 2**32),
    st.sampled_from([1.0, -2.5, "1", "NaN", "-Infinity", [1, "a"], {"id": 1}]),
    st.text(st.characters(exclude_categories=["Cs"]), max_size=6),
)
objects = st.fixed_dictionaries(
    {"id": st.integers(0, 9) | json_values},
    optional={"t": json_values, "x": st.floats() | json_values, "T": json_values},
).map(lambda record: json.dumps(record).encode())
payloads = st.one_of(
    objects,
    objects,
    st.tuples(objects, st.integers(0, 40)).map(lambda pair: pair[0][: pair[1]]),
    st.binary(max_size=8),
    st.none(),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(payloads, min_size=60, max_size=80))
def test_payloads_match_reference_decoder_and_route_to_exactly_one_output(
    spark, values
):
    fields = {"id": "INTEGER", **MIXED_FEATURES}
    expected = [
        (
            offset,
            *(
                typed((parse_json_object(value) or {}).get(name), fields[name])
                for name in fields
            ),
        )
        for offset, value in enumerate(values)
    ]
    scorer = Scorer(
        spark,
        sql_package("SELECT *, x AS prediction FROM __THIS__", MIXED_FEATURES, {}),
    )
    messages = payload_frame(spark, *values)
    predictions, dead_letters = scorer.route(messages)

    assert_rows(
        scorer.decode(messages).select(origin("msg_offset"), *fields), None, expected
    )
    valid_rows = [row for row in expected if None not in row]
    assert_rows(predictions.select(origin("msg_offset"), *fields), None, valid_rows)
    rejected_rows = [(row[0], values[row[0]]) for row in expected if None in row]
    assert_rows(dead_letters.select("msg_offset", "value"), None, rejected_rows)


def test_decoding_preserves_types_for_duplicate_keys_and_non_finite_literals(spark):
    cases = {
        b'{"id": 1, "id": "1", "x": 1.5, "x": "1.5", "t": "a"}': (None, "a", None),
        b'{"id": "1", "id": 1, "x": "1.5", "x": 1.5}': (1, None, 1.5),
        b'{"id": 1, "id": 1.0, "x": NaN, "x": "\\"NaN\\""}': (None, None, None),
        b'{"t": NaN, "x": "+INF"}': (None, "NaN", math.inf),
        b'{"t": -Infinity, "x": -INF, "id": "2"}': (None, "-Infinity", -math.inf),
        b'{"t": "\\"NaN\\"", "x": "+Infinity", "id": 2}': (2, '"NaN"', math.inf),
        b'{"t": 1e999, "x": "-INF"}': (None, "Infinity", -math.inf),
        b'{"t": {"a": 1, "a": 2}, "x": "NaN", "id": []}': (
            None,
            '{"a":1,"a":2}',
            math.nan,
        ),
        b'{"x": Infinity, "x": "inf", "id": 3}': (3, None, None),
    }
    decoded = decode_messages(
        payload_frame(spark, *cases), PackageConfig(MIXED_FEATURES).record_schema()
    )
    expected = [(offset, *fields) for offset, fields in enumerate(cases.values())]
    assert_rows(
        decoded.select(origin("msg_offset"), "id", *MIXED_FEATURES), None, expected
    )


@pytest.mark.parametrize(
    "rule, refused",
    [(NonFinite.ACCEPT, []), (NonFinite.REJECT_NAN, [1]), (NonFinite.REJECT, [1, 2])],
)
def test_non_finite_rules(spark, rule, refused):
    package = sql_package(
        "SELECT *, x AS prediction FROM __THIS__", {"x": "DOUBLE"}, {}
    )
    values = [
        json.dumps({"id": 1, "x": x}).encode() for x in (1e308, math.nan, -math.inf)
    ]
    messages = [message(n, value) for n, value in enumerate(values)] + [
        message(3, values[1], None)
    ]
    scorer = Scorer(spark, package, ScoringOptions(non_finite=rule))
    assert_rows(
        scorer.route(message_frame(spark, messages)).dead_letters[
            "msg_offset", "reason", "detail"
        ],
        None,
        [
            (3, "invalid_fields", "timestamp"),
            *((n, "non_finite", "x") for n in refused),
        ],
    )


def test_feature_names_may_match_metadata_columns_or_contain_special_characters(spark):
    record = {
        "id": 1,
        "value": 2.0,
        "topic": "t",
        "msg_offset": 7,
        "reason": "r",
        "a.b `c`": 3,
    }
    features = dict(
        zip(list(record)[1:], ["DOUBLE", "STRING", "INTEGER", "STRING", "INTEGER"])
    )
    package = sql_package(
        "SELECT *, value * `a.b ``c``` AS prediction FROM __THIS__", features, {}
    )
    messages = payload_frame(spark, json.dumps(record).encode(), b"{}")
    predictions, dead_letters = Scorer(spark, package).route(messages)
    (published,) = collect_rows(prediction_messages(predictions))
    assert (published.topic, published.msg_offset) == ("input", 0)
    assert json.loads(published.value) == record | {
        "prediction": 6.0,
        "timestamp": "2025-03-01T22:00:00.000Z",
        "prediction_label": "6.0",
    }
    assert_rows(
        dead_letters.select("value", "reason"), None, [(b"{}", "malformed_json")]
    )


def test_internal_column_names_are_reserved(spark):
    package = sql_package(
        "SELECT *, 1 AS prediction FROM __THIS__", {"_Origin_value": "STRING"}
    )
    with pytest.raises(PackageError, match="reserved"):
        Scorer(spark, package)


@pytest.mark.parametrize(
    "columns", [["*"], ["value", "timestamp"]], ids=["placed", "unplaced"]
)
@pytest.mark.parametrize("kept", ["*", "id, clean_text, timestamp"])
def test_dropped_rows_are_detected_despite_duplicate_ids_and_rows(spark, columns, kept):
    statement = f"SELECT {kept}, {KEYWORD_RULE} AS prediction FROM __THIS__ WHERE clean_text != 'x'"
    values = [comment_payload(1, "nice"), comment_payload(1, "x")] * 2 + [
        comment_payload(1, "hate")
    ]
    messages = payload_frame(spark, *values).select(*columns)
    predictions, dead_letters = Scorer(spark, sql_package(statement)).route(messages)
    assert_rows(
        predictions.select("prediction_label"), None, [("good",), ("good",), ("bad",)]
    )
    assert_rows(
        dead_letters.select("value", "reason"),
        None,
        [(values[1], "skipped_by_model")] * 2,
    )


@pytest.mark.parametrize(
    "columns", [["*"], ["value", "timestamp"]], ids=["placed", "unplaced"]
)
@pytest.mark.parametrize("ids", [(0, 1, 2), (0, 0, 2), (1, 2)])
def test_duplicated_model_output_raises_even_when_other_rows_are_dropped(
    spark, columns, ids
):
    package = sql_package(
        "SELECT *, explode(array_repeat(0d, id)) AS prediction FROM __THIS__"
    )
    messages = payload_frame(
        spark, *(comment_payload(record_id, "") for record_id in ids)
    ).select(*columns)
    with pytest.raises(ModelFailure, match="twice"):
        Scorer(spark, package).route(messages)


def test_non_exhaustive_model_scores_each_message_once(spark):
    calls = spark.sparkContext.accumulator(0)
    options = ScoringOptions(label_rule=row_function(lambda prediction: calls.add(1)))
    messages = payload_frame(
        spark, comment_payload(1, "nice"), comment_payload(2, "hate"), None
    )
    outputs = Scorer(spark, keyword_package(), options).route(messages)
    assert [len(collect_rows(df)) for df in outputs * 2] == [
        2,
        1,
        2,
        1,
    ] and calls.value == 2


def test_model_can_project_overwrite_and_read_input_columns(spark):
    columns = (
        "id, upper(clean_text) AS clean_text, timestamp, year(timestamp) AS prediction"
    )
    scorer = Scorer(spark, sql_package(f"SELECT {columns} FROM __THIS__", labels={}))
    predictions = flatten(
        scorer.predict(payload_frame(spark, None, comment_payload(7, "hi")))
    )
    assert "Exchange" not in physical_plan(predictions)
    assert_rows(predictions, None, [(0, 1, 7, "HI", 2025, START, "2025")])
    with pytest.raises(PackageError, match="must pass on id or timestamp"):
        Scorer(spark, sql_package("SELECT 1 AS prediction FROM __THIS__"))


def test_numeric_predictions_match_only_all_digit_label_keys(spark):
    labels = {
        0: "zero",
        "02": 5,
        "1000": "grand",
        "-1": "minus",
        "1.5": "half",
        "7": None,
    }
    assert label_predictions(spark, [-0.0, 2, 1000, 7], labels) == [
        "zero",
        "5",
        "grand",
        None,
    ]
    assert label_predictions(spark, [-1, 1.5, 2.5], labels) == ["rejected"] * 3
    assert label_predictions(spark, [2], labels, "INTEGER") == ["5"]
    assert label_predictions(spark, [2], {"two": "pair"}) == ["rejected"]


def test_string_predictions_match_label_keys_exactly(spark):
    labels = {"spam": "junk", "1": "one"}
    assert label_predictions(spark, ["spam", "Spam", "1"], labels, "STRING") == [
        "junk",
        "rejected",
        "one",
    ]


def test_empty_label_mapping_uses_prediction_as_label(spark):
    assert label_predictions(spark, [2, -0.25]) == ["2.0", "-0.25"]


def test_bands_override_label_mapping(spark):
    rule = bands([10, 100], ["low", "mid", "high"])
    labels = label_predictions(
        spark, [-5, 9.99, 10, 100, math.nan], {"10": "ten"}, label_rule=rule
    )
    assert labels == ["low", "low", "mid", "high", None]
    with pytest.raises(ValueError):
        bands([100, 10], ["low", "mid", "high"])


def test_row_function_results_are_cast_to_string(spark):
    results = {0: None, 1: 10**30, 2: 2.5, 3: "é", 4: True}
    labels = label_predictions(
        spark, list(results), label_rule=row_function(results.get)
    )
    assert labels == [None, "1" + "0" * 30, "2.5", "é", "true"]


def test_record_schema_starts_with_the_id(spark):
    config = PackageConfig({"note": "STRING", "count": "INTEGER", "size": "DOUBLE"})
    decoded = decode_messages(payload_frame(spark, b"{}"), config.record_schema())
    expected = [("id", "int"), ("note", "string"), ("count", "int"), ("size", "double")]
    assert decoded.dtypes[:4] == expected


@pytest.mark.parametrize(
    "table, package, model_step",
    [("messages", "mood_stars", "split("), ("feature_messages", "tier_v1", "UDF(")],
)
def test_scoring_runs_in_single_jvm_pass_without_shuffle(
    spark, handmade, table, package, model_step
):
    table_paths = [
        f"{handmade.folder}/model_{name}.parquet" for name in ("packages", "weights")
    ]
    scorer = Scorer(spark, WeightCatalog.read(spark, *table_paths).load(package))
    messages = FolderTopic(f"{handmade.folder}/{table}.parquet").read(spark)
    plan = physical_plan(
        scorer.predict(messages).select(origin("msg_offset"), "prediction_label")
    )
    typed_parse = "from_json(StructField(id,IntegerType"
    assert plan.count(typed_parse) == plan.count(model_step) == 1
    # The only other parses are fallbacks that read a suspect payload's string values and types.
    fallback_plan = plan[plan.index("_faulty_payload) AND") : plan.index("ELSE lambda")]
    assert plan.count("from_json(") == 3 and fallback_plan.count("from_json(") == 2
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        "ReadSchema: struct<msg_offset:bigint,value:binary,timestamp:timestamp>" in plan
    )
