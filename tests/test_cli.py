"""End-to-end CLI tests, from publishing to consuming. All records are synthetic."""

import json

import pytest

from scoreflow import AppendTable, FolderTopic, KafkaTopic
from scoreflow.cli import build_parser, parse_start, parse_topic


@pytest.fixture
def run(spark):
    def run_command(command_line: str) -> None:
        args = build_parser().parse_args(command_line.split())
        args.command(spark, args)

    return run_command


def test_parses_topic_addresses_and_starting_offsets():
    assert parse_topic("kafka://a:1,b:2/in") == KafkaTopic("in", "a:1,b:2")
    assert parse_topic("hdfs://cluster/topics/in") == FolderTopic(
        "hdfs://cluster/topics/in"
    )
    assert list(map(parse_start, ["earliest", "7", '{"0": 15}'])) == [
        "earliest",
        7,
        {0: 15},
    ]


def test_serve_defaults_to_three_topics_on_local_broker():
    args = build_parser().parse_args(["serve", "mood", "--checkpoint", "progress"])
    topics = [
        KafkaTopic(name, "localhost:9092")
        for name in ("messages", "predictions", "errors")
    ]
    assert [args.input, args.predictions, args.errors] == topics
    assert (args.start, args.max_messages) == ("latest", 1_000)


def test_install_publish_serve_and_consume(spark, handmade, tmp_path, run, capsys):
    records = [
        {"id": 1, "clean_text": "love"},
        {"id": 2, "clean_text": "hate"},
        {"id": 3},
    ]
    (tmp_path / "records.json").write_text("\n".join(map(json.dumps, records)))
    package_args = f"mood_v1 --models {tmp_path}/models"
    table_args = [
        f"--{t} {handmade.folder}/model_{t}.parquet" for t in ("packages", "weights")
    ]
    stream_args = f"--start earliest --drain --max-messages 2 --checkpoint {tmp_path}"

    run(f"install {package_args} {' '.join(table_args)}")
    run(f"publish {tmp_path}/records.json {tmp_path}/sent --format json")
    run(f"record {tmp_path}/sent {tmp_path}/in --file-messages 2")
    topic_args = f"--input {tmp_path}/in --errors {tmp_path}/errors"
    run(
        f"serve {package_args} {topic_args} --predictions {tmp_path}/out {stream_args}/serving"
    )
    run(f"consume --input {tmp_path}/out {stream_args}/consuming")
    printed = [
        tuple(json.loads(line).values())
        for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(printed) == [("hate", "BAD"), ("love", "GOOD")]

    run(f"score {package_args} {topic_args}")
    assert "good" in capsys.readouterr().out
    errors_df = FolderTopic(f"{tmp_path}/errors").read(spark)
    assert [row.value for row in errors_df.collect()] == [b'{"id":3}'] * 2


def test_consume_outputs_all_rows_without_truncation(spark, rig, run, capsys):
    texts = [f"{i} " + "long " * 50 for i in range(1_200)]
    rig.send(
        *(
            json.dumps({"clean_text": t, "prediction_label": "ok"}).encode()
            for t in texts
        )
    )
    consume_command = (
        f"consume --input {rig.input.path} --start earliest --drain --max-messages 0"
    )
    run(f"{consume_command} --checkpoint {rig.folder}/printing")
    printed = [
        json.loads(line)["clean_text"] for line in capsys.readouterr().out.splitlines()
    ]
    run(
        f"{consume_command} --checkpoint {rig.folder}/storing --output {rig.folder}/table"
    )
    stored = [
        row.clean_text
        for row in AppendTable(f"{rig.folder}/table").read(spark).collect()
    ]
    assert sorted(printed) == sorted(stored) == sorted(texts)


def test_jobs_run_by_name(spark, handmade, tmp_path, run):
    run(f"run decode_text_messages {handmade.folder} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        handmade.rows("messages")
    )
