"""Score message streams and tables with packaged MLlib models."""

from scoreflow.batch import Batch, Sink
from scoreflow.functions.labels import bands, row_function
from scoreflow.models.catalog import WeightCatalog
from scoreflow.models.config import ConfigError, PackageConfig, PackageError
from scoreflow.models.package import ModelDirectory, ModelPackage
from scoreflow.operators.score import ModelFailure, Scorer, ScoringOptions
from scoreflow.operators.validate import NonFinite, Reason
from scoreflow.sinks.files import AppendTable, DailyFolders
from scoreflow.sinks.tables import MergedTable, SnapshotTable, upsert_table
from scoreflow.sinks.topics import MessageSink, PredictionSink, preview
from scoreflow.sources.folder import FolderTopic
from scoreflow.sources.kafka import KafkaTopic
from scoreflow.sources.topic import publish_records
from scoreflow.streaming.quarantine import Quarantine
from scoreflow.streaming.service import Route, serve, start_service
from scoreflow.streaming.subscription import Subscription

__all__ = [
    "AppendTable",
    "Batch",
    "ConfigError",
    "DailyFolders",
    "FolderTopic",
    "KafkaTopic",
    "MergedTable",
    "MessageSink",
    "ModelDirectory",
    "ModelFailure",
    "ModelPackage",
    "NonFinite",
    "PackageConfig",
    "PackageError",
    "PredictionSink",
    "Quarantine",
    "Reason",
    "Route",
    "Scorer",
    "ScoringOptions",
    "Sink",
    "SnapshotTable",
    "Subscription",
    "WeightCatalog",
    "bands",
    "preview",
    "publish_records",
    "row_function",
    "serve",
    "start_service",
    "upsert_table",
]
