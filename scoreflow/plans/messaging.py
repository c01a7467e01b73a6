"""Jobs that publish the service's input and consume its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.operators.decode import PAYLOAD, decode_messages, with_position
from scoreflow.plans.workspace import BACKLOG_MESSAGES, COMMENTS_CONFIG, Workspace
from scoreflow.sinks.files import AppendTable
from scoreflow.sinks.topics import MessageSink
from scoreflow.sources.folder import FolderTopic
from scoreflow.sources.topic import publish_records
from scoreflow.streaming.consumers import PredictionHistory, consume_labels
from scoreflow.streaming.service import serve


def publish_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all comments, including incomplete ones, as JSON and read the topic back."""
    topic = _publish_comments(Workspace(spark, data_dir))
    decoded = decode_messages(
        topic.read(spark), COMMENTS_CONFIG.record_schema(wide_ids=True)
    )
    payload = F.col(PAYLOAD).cast("string").alias("value")
    return decoded.select(payload, "id", "clean_text", "timestamp")


def consume_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Consume the recorded predictions topic and return each text with its uppercased label."""
    workspace = Workspace(spark, data_dir, work_dir, max_messages=max_messages)
    return _consume_to_table(
        workspace, workspace.recording("prediction_messages"), ["clean_text"]
    )


def publish_score_consume(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Run the pipeline end to end: publish the comments, score them and consume the predictions."""
    workspace = Workspace(spark, data_dir, max_messages=max_messages)
    outputs = workspace.outputs()
    serve(
        spark,
        workspace.catalog,
        outputs.route("mood_v1", workspace.backlog(_publish_comments(workspace))),
    )
    labelled = _consume_to_table(workspace, outputs.predictions, ["id", "clean_text"])
    return labelled.select("id", "clean_text", "label")


def load_published_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Load the predictions topic into a deduplicated table that tracks each row's duplicates."""
    workspace = Workspace(spark, data_dir, work_dir, max_messages=max_messages)
    history = PredictionHistory(
        workspace.path("history"), COMMENTS_CONFIG.prediction_schema()
    )
    error_sink = MessageSink(workspace.topic("errors"))
    history.follow(
        spark, workspace.backlog("prediction_messages"), error_sink
    ).awaitTermination()
    return history.read(spark)


def _publish_comments(workspace: Workspace) -> FolderTopic:
    topic = workspace.input_topic("comments")
    publish_records(
        workspace.table("source_comments"), topic, ["id", "clean_text"], "created_at"
    )
    return topic


def _consume_to_table(
    workspace: Workspace, predictions_topic: FolderTopic, field_names: list[str]
) -> DataFrame:
    sink = AppendTable(workspace.path("labelled"))
    fields = [COMMENTS_CONFIG.record_schema()[name] for name in field_names]
    consume_labels(
        workspace.spark, workspace.backlog(predictions_topic), fields, sink
    ).awaitTermination()
    return sink.read(workspace.spark, with_position(fields).add("label", "string"))
