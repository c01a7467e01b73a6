from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scoreflow.llm.sharding import link_exact_duplicates, shard_documents, write_shards
from tests.llm.corpora import documents, with_conflicting_columns


def shard_table(df, num_shards):
    return shard_documents(df, link_exact_duplicates(df), num_shards, F.length("text"))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_communities_are_colocated_when_every_document_has_links(spark, prose):
    sizes = {node: prose.randint(50, 150) for node in range(2_400)}
    links = [
        (node, node // 30 * 30 + prose.randrange(30))
        for node in sizes
        for _ in range(4)
    ]
    links += [(prose.randrange(2_400), prose.randrange(2_400)) for _ in range(200)]
    df = spark.createDataFrame(list(sizes.items()), "doc_id long, bytes long")
    edges_df = spark.createDataFrame([*links, (None, 1), (1, 99_999)], "x long, y long")
    assignments = shard_documents(df, edges_df, 8, F.col("bytes")).collect()

    shard_by_id = {row.doc_id: row.shard for row in assignments}
    # Random assignment would cut 7/8 of the edges.
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in links) < 0.15 * len(links)
    loads = [
        sum(size for node, size in sizes.items() if shard_by_id[node] == i)
        for i in range(8)
    ]
    assert max(loads) - min(loads) < 0.02 * min(loads)
    assert_contiguous_slots(assignments)


def test_exact_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, prose):
    texts = [prose.text(prose.randint(5, 200)) for _ in range(1_500)]
    hot_text = prose.text(100)
    texts += texts[:200] + texts[:50] + [hot_text] * 900
    prose.shuffle(texts)
    df = documents(spark, texts)
    rows = sorted(shard_table(df, 10).collect())
    assert rows == sorted(shard_table(df.repartition(3), 10).collect())

    loads, shard_ids = Counter(), defaultdict(set)
    for row in rows:
        loads[row.shard] += len(row.text)
        shard_ids[row.text].add(row.shard)
    assert sorted(loads) == list(range(10)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert (
        len(shard_ids.pop(hot_text)) >= 4
        and sum(len(s) > 1 for s in shard_ids.values()) <= 4
    )
    assert_contiguous_slots(rows)


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None), (2, None), (3, "")]
    rows += [(4, "x" * 3_000_000), *((doc_id, "text") for doc_id in range(5, 30))]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    sharded_df = shard_table(df, 3)
    assert sharded_df.columns == [*df.drop("shard", "slot").columns, "shard", "slot"]
    actual = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(rows))
    assert_contiguous_slots(actual)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, count in Counter(row.shard for row in actual).items():
        written = pq.read_table(tmp_path / f"shards/shard={shard}")
        assert written["slot"].to_pylist() == list(range(count))


def test_shards_stay_balanced_with_skewed_duplicate_or_null_ids(spark):
    ids = F.expr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id DIV 6 END").alias(
        "doc_id"
    )
    df = spark.range(9_000).select(ids, F.lit("the same").alias("text"))
    empty_edges_df = spark.createDataFrame([], "a long, b long")
    rows = shard_documents(df, empty_edges_df, 10, F.lit(1)).collect()
    assert Counter(row[:2] for row in rows) == Counter(map(tuple, df.collect()))
    loads = Counter(row.shard for row in rows)
    assert (
        sorted(loads) == list(range(10))
        and max(loads.values()) - min(loads.values()) <= 2
    )
    shard_counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, row.shard) for row in rows}
    )
    assert shard_counts.pop(None) == shard_counts.pop(-1) == 10 and set(
        shard_counts.values()
    ) == {1}
    assert_contiguous_slots(rows)


def test_few_rows_with_same_id_are_split_if_they_exceed_shard_capacity(spark):
    df = spark.createDataFrame([(1, "text")] * 4, "doc_id long, text string")
    assert sorted(shard_table(df, 4).collect()) == [
        (1, "text", shard, 0) for shard in range(4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert shard_table(documents(spark, []), 4).isEmpty()
