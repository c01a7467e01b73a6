"""Sum the weights of each text's keys using a lookup table that is too large to broadcast.

A text has about as many keys as words, so exploding it to one row per key would multiply its size.
Instead, both sides are shuffled as *packets*: binary buffers holding all keys of one batch that
hash to the same bucket. A task loads one table bucket at a time and streams the texts' request
packets against it. The responses are also packed, then shuffled back to their originating batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.arrays import (
    HashIndex,
    assign_buckets,
    combine_hashes,
    is_run_start,
    lengths_to_offsets,
    stable_argsort,
)
from scoreflow.llm.frames import ScratchSpace
from scoreflow.llm.words import split_text_blocks
from scoreflow.session import cached, temporary_settings

SUM_COLUMNS = ("known", "base", "gain")
"""The count of word keys, the sum of their weights, and the sum of all other weights."""

_KEYS_PER_BUCKET = 1 << 20
_RESPONSE_COLUMNS = ["rows", "batch", "ids"]
_REQUEST_COLUMNS = ["bucket", "keys", *_RESPONSE_COLUMNS]
_PARTIAL_SUM_DTYPE = np.dtype(
    {
        "names": ["owner", "keys", "tokens", *SUM_COLUMNS],
        "formats": ["i4"] * 3 + ["f8"] * 3,
    }
)
_CACHE_SETTINGS = {
    # Packets are large, and hashes do not compress.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class Weights:
    """In-memory `SUM_COLUMNS` per distinct key. A key may have both word and non-word weights."""

    def __init__(self, keys: np.ndarray, is_word: np.ndarray, weights: np.ndarray):
        codes, self._keys = pd.factorize(keys)
        values = is_word, weights * is_word, weights * ~is_word
        # A trailing row of zeros is the default for missing keys.
        self._sums = np.column_stack(
            [np.bincount(codes, x, len(self._keys) + 1) for x in values]
        )

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self._keys)

    def add_to(
        self, sums: np.ndarray, row_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Accumulate the weights of `keys` into `sums[:, row_indices]`. Return a mask of misses."""
        positions = self._index.find(keys)
        for total, values in zip(sums, self._sums.take(positions, axis=0).T):
            total += np.bincount(row_indices, values, len(total))
        return positions < 0


class KeyBloomFilter:
    """A Bloom filter with one row of 64-bit `words` per bucket. It never gives false negatives."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def add(self, keys: np.ndarray) -> None:
        np.bitwise_or.at(self.words.reshape(-1), *self._locate(keys))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        indices, masks = self._locate(keys)
        return self.words.take(indices) & masks == masks

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_buckets, width = self.words.shape
        indices = assign_buckets(keys, n_buckets) * width + (
            (keys >> 18 & 0xFFFFFF) * width >> 24
        )
        return indices, 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (
            keys >> 12 & 63
        )


class PackedTable:
    """A (key, is_word, weight) lookup table with hashed keys, split into bounded-size buckets."""

    def __init__(self, table: DataFrame):
        self._size = table.count()
        parallelism = table.sparkSession.sparkContext.defaultParallelism
        n_buckets = self._buckets = max(self._size // _KEYS_PER_BUCKET + 1, parallelism)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _coalesce_batches(batches):
                columns = [column.to_numpy() for column in chunk.columns]
                bucket_ids = assign_buckets(columns[0], n_buckets)
                order, sizes = stable_argsort(bucket_ids), np.bincount(bucket_ids)
                packed_columns = [
                    _cut(values[order], sizes[sizes > 0]) for values in columns
                ]
                names = ["bucket", "keys", "is_word", "weights"]
                yield pa.record_batch([np.flatnonzero(sizes), *packed_columns], names)

        schema = "bucket long, keys binary, is_word binary, weights binary"
        self._packets = table.select("key", "is_word", "weight").mapInArrow(
            pack, schema
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the packed table so that it is computed only once within the `with` block."""
        spark = self._packets.sparkSession
        with temporary_settings(spark, _CACHE_SETTINGS), cached(self._packets):
            yield

    def key_filter(self, max_words: int, scratch: ScratchSpace) -> KeyBloomFilter:
        """Build a Bloom filter of the table's keys, computing each bucket's row on an executor."""
        width = min(self._size // 4, max_words) // self._buckets + 1

        def build_filter(packets: pa.Table) -> pa.Table:
            bloom = KeyBloomFilter(np.zeros((1, width), np.int64))
            bloom.add(_concat_buffers(packets["keys"], np.int64))
            return pa.table(
                {"bucket": packets["bucket"][:1], "words": [bloom.words.tobytes()]}
            )

        by_bucket = self._packets.select("bucket", "keys").groupBy("bucket")
        filters = scratch.keep(
            by_bucket.applyInArrow(build_filter, "bucket long, words binary")
        ).toArrow()
        words = np.zeros((self._buckets, width), np.int64)
        words[filters["bucket"].to_numpy()] = _concat_buffers(
            filters["words"], np.int64
        ).reshape(-1, width)
        return KeyBloomFilter(words)

    def sum_weights(
        self,
        texts: DataFrame,
        local_lookup: Callable[[pa.Array], tuple[np.ndarray, ...]],
    ) -> DataFrame:
        """Return `id`, `tokens` and `SUM_COLUMNS` for each (id, text) row.

        Given a block of texts, `local_lookup` returns their token counts, the sums it can resolve
        locally, and the row indices and keys that still need to be joined.
        """
        n_buckets = self._buckets

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_index, batch in enumerate(batches):
                blocks = list(split_text_blocks(batch["text"].fill_null("")))
                tokens, sums, row_indices, keys = zip(*map(local_lookup, blocks))
                row_indices = list(
                    map(np.add, row_indices, lengths_to_offsets(list(map(len, blocks))))
                )
                tokens, sums, row_indices, keys = map(
                    np.hstack, (tokens, sums, row_indices, keys)
                )
                # The checksum ensures a retried task reuses a batch id only for identical rows.
                checksum = combine_hashes(
                    np.arange(len(batch)), batch["digest"].to_numpy()
                ).sum()
                batch_id = f"{TaskContext.get().partitionId()}/{batch_index}/{checksum}"
                n_requested = np.bincount(row_indices, minlength=len(batch))
                local_sums = _parts(np.arange(len(batch)), sums, -n_requested, tokens)
                ids = pa.ListArray.from_arrays([0, len(batch)], batch["id"])
                columns = [
                    [int(checksum % n_buckets)],
                    [b""],
                    [local_sums],
                    [batch_id],
                    ids,
                ]
                yield pa.record_batch(columns, _REQUEST_COLUMNS)
                columns = _build_requests(row_indices, keys, n_buckets)
                size = len(columns[0])
                columns += [
                    pa.array([batch_id] * size, pa.string()),
                    pa.nulls(size, ids.type),
                ]
                yield pa.record_batch(columns, _REQUEST_COLUMNS)

        id_type = texts.schema["id"].dataType.simpleString()
        response_schema = f"rows binary, batch string, ids array<{id_type}>"
        inputs = texts.select("id", F.xxhash64("id", "text"), F.make_valid_utf8("text"))
        return (
            inputs.toDF("id", "digest", "text")
            .mapInArrow(emit_requests, f"bucket long, keys binary, {response_schema}")
            .unionByName(self._packets, allowMissingColumns=True)
            .repartition("bucket")
            .sortWithinPartitions("bucket", F.col("weights").isNull())
            .mapInArrow(_process_requests, response_schema)
            .groupBy("batch")
            .applyInArrow(
                _sum_responses,
                f"id {id_type}, tokens long, {' double, '.join(SUM_COLUMNS)} double",
            )
        )


def _cut(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Split `values` into consecutive slices of the given `sizes`, one binary value per slice."""
    offsets = pa.array(
        lengths_to_offsets(sizes) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def _concat_buffers(buffers: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches into roughly bucket-sized tables to produce fewer, larger packets."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= _KEYS_PER_BUCKET:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_requests(row_indices: np.ndarray, keys: np.ndarray, n_buckets: int) -> list:
    """Return the non-empty buckets, their packed keys, and their run-length encoded row indices."""
    bucket_ids = assign_buckets(keys, n_buckets)
    order = stable_argsort(row_indices)
    order = order[stable_argsort(bucket_ids[order])]
    n_keys = np.bincount(bucket_ids)
    nonempty = np.flatnonzero(n_keys)
    row_indices = row_indices[order]
    offsets = lengths_to_offsets(n_keys[nonempty])
    is_start = np.append(is_run_start(row_indices), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    runs = (
        np.column_stack([row_indices[starts[:-1]], np.diff(starts)])
        .astype(np.int32)
        .ravel()
    )
    n_runs = np.diff(np.searchsorted(starts, offsets))
    return [nonempty, _cut(keys[order], n_keys[nonempty]), _cut(runs, 2 * n_runs)]


def _parts(
    row_indices: np.ndarray, sums: np.ndarray, keys: np.ndarray, tokens: object = 0
) -> bytes:
    """Serialise partial sums for a batch's rows. `keys` counts resolved minus requested keys."""
    return np.rec.fromarrays(
        np.broadcast_arrays(row_indices, keys, tokens, *sums), _PARTIAL_SUM_DTYPE
    ).tobytes()


def _process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve lookup requests. Input must be sorted by bucket, table packets before requests."""
    bucket, entries, lookup = None, [], None
    for batch in batches:
        yield batch.filter(batch["ids"].is_valid()).select(_RESPONSE_COLUMNS)
        batch = batch.filter(batch["ids"].is_null())
        is_request = batch["weights"].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            is_run_start(2 * batch["bucket"].to_numpy() + is_request)
        )
        for start, end in pairwise([*starts, len(batch)]):
            packets = batch[start:end]
            if packets["bucket"][0].as_py() != bucket:
                bucket = packets["bucket"][0].as_py()
                entries = []
                lookup = None
            if not is_request[start]:
                entries.append(packets)
                continue
            if lookup is None:
                bucket_table, entries = pa.Table.from_batches(entries, batch.schema), []
                dtypes = {"keys": np.int64, "is_word": bool, "weights": float}
                lookup = Weights(
                    *(
                        _concat_buffers(bucket_table[name], dtype)
                        for name, dtype in dtypes.items()
                    )
                )
            row_indices, lengths = (
                _concat_buffers(packets["rows"], np.int32).reshape(-1, 2).T
            )
            sums = np.zeros((len(SUM_COLUMNS), len(row_indices)))
            runs = np.arange(len(row_indices))
            lookup.add_to(
                sums,
                np.repeat(runs, lengths),
                _concat_buffers(packets["keys"], np.int64),
            )
            partials = np.frombuffer(_parts(row_indices, sums, lengths), np.uint8)
            sizes = (
                pc.binary_length(packets["rows"]).to_numpy()
                // 8
                * _PARTIAL_SUM_DTYPE.itemsize
            )
            yield pa.record_batch(
                [_cut(partials, sizes), packets["batch"], packets["ids"]],
                _RESPONSE_COLUMNS,
            )


def _sum_responses(answers: pa.Table) -> pa.Table:
    """Aggregate one batch's partial sums into per-row totals."""
    ids = pc.list_flatten(answers["ids"])
    partials = _concat_buffers(answers["rows"], _PARTIAL_SUM_DTYPE)
    totals = {
        name: np.bincount(partials["owner"], partials[name])
        for name in _PARTIAL_SUM_DTYPE.names[1:]
    }
    if totals.pop("keys").any():
        raise RuntimeError(
            "a repeated task saw the texts in another order; store them first"
        )
    return pa.table({"id": ids, **totals, "tokens": totals["tokens"].astype(np.int64)})
