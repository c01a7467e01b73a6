"""Build a globally sorted index of web archives with an external merge of their sorted runs.

Spark range-partitions the captures into roughly equal partitions, and each task merges its slice
of every run with a loser tree. A partition boundary can fall between any two captures, even with
equal keys, so a skewed URL can span several partitions. Its captures are numbered consecutively
across them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreflow.llm.arrays import is_run_start
from scoreflow.llm.frames import ScratchSpace
from scoreflow.storage import checkpoint_to_shared_folder

SORT_KEY = ["url_key", "captured_at", "record_id"]

# Groups: scheme, host, port, path and query. User info and fragment are matched but discarded.
_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalize `url` into a SURT-style key that sorts by domain.

    `https://www.Example.com:443/a/?y=2&x=1#top` becomes `com,example)/a?x=1&y=2`. URLs without a
    host are only lowercased.
    """
    url_match = _URL.fullmatch(url.lower())
    if not url_match:
        return url.lower()
    scheme, host, port, path, query = url_match.groups("")
    reversed_host = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    port = f":{port}" if port not in ("", _DEFAULT_PORTS.get(scheme)) else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{query}"


def build_sorted_run(captures: pa.RecordBatch, run_name: str) -> pa.RecordBatch:
    """Sort `captures` by `SORT_KEY` and add the `run` and `run_position` columns."""
    run = captures.sort_by([(column, "ascending") for column in SORT_KEY])
    run = run.append_column("run", pa.repeat(run_name, run.num_rows))
    return run.append_column("run_position", pa.array(np.arange(run.num_rows)))


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs, breaking ties by run order. Items must not be None.

    Each internal node stores the run that lost the comparison at that node. After yielding an item,
    only the path from the winner's leaf to the root is updated, costing log2(k) comparisons.
    """
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(a: int, b: int) -> bool:
        return heads[a] is not None and (
            heads[b] is None or (heads[a], a) < (heads[b], b)
        )

    # Node 1 is the root, node n has children 2n and 2n + 1, and run r is leaf num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if precedes(b, a) else (a, b)
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_runs(runs: DataFrame, range_captures: int = 100_000) -> DataFrame:
    """Merge runs from one or more `read_capture_runs` calls into an index ordered by `SORT_KEY`.

    Add a gapless global `rank` and a `capture_number` within each URL key, both zero-based.
    Timestamp ties are broken by record ID, and duplicates are preserved. Each task merges about
    `range_captures` rows. Empty input produces an empty index.
    """
    spark = runs.sparkSession
    columns = runs.drop("run", "run_position").columns
    with ScratchSpace(spark) as scratch:
        runs = scratch.keep(runs)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, runs.count() // range_captures + 1
        )
        partitioned = runs.repartitionByRange(
            num_partitions, *SORT_KEY, "run", "run_position"
        )
        # A shuffle does not preserve row order, so re-sort each run within its partition.
        partitioned = partitioned.sortWithinPartitions("run", "run_position")
        partitioned = partitioned.withColumn("part", F.spark_partition_id())
        numbering_schema = StructType.fromDDL("position long, capture_number long")
        merged = partitioned.mapInArrow(
            _merge_range, StructType([*partitioned.schema, *numbering_schema])
        )
        merged = scratch.keep(merged.drop("run", "run_position"))

        capture_offset = F.when(
            F.col("url_key") == F.col("first_key"), F.col("earlier_captures")
        )
        index = merged.join(F.broadcast(_range_starts(merged)), "part").select(
            (F.col("earlier_rows") + F.col("position")).alias("rank"),
            (F.coalesce(capture_offset, F.lit(0)) + F.col("capture_number")).alias(
                "capture_number"
            ),
            *columns,
        )
        return checkpoint_to_shared_folder(index)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    captures = pa.Table.from_batches(batches)
    url_keys, timestamps, record_ids = (captures[column] for column in SORT_KEY)
    row_indices = range(captures.num_rows)
    keys = list(
        zip(
            url_keys.to_pylist(),
            timestamps.cast(pa.int64()).to_pylist(),
            record_ids.to_pylist(),
            row_indices,
        )
    )
    run_starts = np.flatnonzero(is_run_start(captures["run"].to_numpy())).tolist()
    runs = [keys[start:end] for start, end in pairwise([*run_starts, len(keys)])]
    merged = captures.take([key[-1] for key in loser_tree_merge(runs)])

    position = np.arange(merged.num_rows)
    group_start = np.maximum.accumulate(
        position * is_run_start(merged["url_key"].to_numpy())
    )
    merged = merged.append_column("position", pa.array(position))
    merged = merged.append_column("capture_number", pa.array(position - group_start))
    yield from merged.to_batches()


def _range_starts(merged: DataFrame) -> DataFrame:
    """Count the rows preceding each partition, both in total and for its `first_key`."""
    partition_stats = merged.groupBy("part").agg(
        F.count("*").alias("rows"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        (F.max_by("capture_number", "position") + 1).alias("last_captures"),
    )
    window = Window.orderBy("part")
    cumulative_captures = F.sum("last_captures").over(
        Window.partitionBy("last_key").orderBy("part")
    )
    key_spans_boundary = F.lag("last_key").over(window) == F.col("first_key")
    return partition_stats.withColumn("so_far", cumulative_captures).select(
        "part",
        "first_key",
        (F.sum("rows").over(window) - F.col("rows")).alias("earlier_rows"),
        F.when(key_spans_boundary, F.lag("so_far").over(window)).alias(
            "earlier_captures"
        ),
    )
