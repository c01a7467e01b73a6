import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import Broadcast, SparkContext

from scoreflow.llm import decontamination
from scoreflow.llm.decontamination import closest_passage, find_leaks
from tests.llm.corpora import documents, with_conflicting_columns

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    """Return the minimum substring edit distance and its earliest end, using the full DP table."""
    column = list(range(len(pattern) + 1))
    best = column[-1], 0
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_symbol != symbol),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def leaks(spark, texts, items, **options):
    benchmark_df = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    docs_df = with_conflicting_columns(documents(spark, texts))
    result_df = find_leaks(docs_df, benchmark_df, **options).select("doc_id", "leaks")
    return [matches for _, matches in sorted(result_df.collect())]


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_passage(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "percent, block_bytes", [(0, 1 << 20), (20, 1 << 20), (35, 400)]
)
def test_finds_exactly_the_matches_within_error_rate(
    spark, prose, percent, block_bytes
):
    items = [prose.text(length) for length in (5, 6, 9, 10, 17, 30, 70)] + [
        "la la la la la di"
    ]
    texts = [prose.text(100) for _ in range(10)] + ["la " * 40]
    for item in items:
        for n_edits in (0, 1, 2, 3, 6, 14, 25):
            prefix = prose.text(prose.choice([0, 30]))
            suffix = prose.text(prose.choice([0, 30]))
            texts.append(f"{prefix} {prose.edited(item, n_edits)} {suffix}")
    texts += [
        f"{prose.edited(items[5], 3)} {items[4]} {prose.text(50)} {prose.edited(items[5], 1)}"
    ]
    texts += [" ".join(items[5].split()[:15]), " ".join(items[5].split()[15:])]

    def get_expected(text):
        candidates = [
            (*reference_edit_distance(item.split(), text.split()), i)
            for i, item in enumerate(items)
        ]
        matches = [
            m for m in candidates if m[0] <= len(items[m[2]].split()) * percent // 100
        ]
        return sorted(
            ((i, distance, end) for distance, end, i in matches), key=lambda m: m[1]
        )

    options = {"error_rate": percent / 100, "block_bytes": block_bytes}
    assert leaks(spark, texts, list(enumerate(items)), **options) == list(
        map(get_expected, texts)
    )


def test_handles_case_punctuation_and_cjk_text(spark):
    items = [(1, "Wie groß ist die “Straße” heute?"), (2, "法国的首都是哪座城市")]
    texts = [
        "x WIE GROSS\nIST — DIE\xa0'STRASSE', HEUTE!!",
        "问：法国的首都是哪个城市？",
    ]
    assert leaks(spark, texts, items) == [[(1, 0, 7)], [(2, 1, 11)]]


def test_handles_edge_case_items_and_texts(spark, prose):
    item = prose.text(20, "bb")
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")]
    texts = [None, "", "too short", f"{prose.text(300_000)} {item}"]
    assert leaks(spark, texts, items) == [
        [],
        [],
        [],
        [(None, 0, 300_020), (1, 0, 300_020)],
    ]
    assert leaks(spark, [item], []) == [[]] and leaks(spark, [], items) == []


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_preserves_all_rows_and_other_columns(spark, prose, block_bytes):
    items = [prose.text(20) for _ in range(6)]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    rows = [(1, "old", items[2])] * 2 + [
        (None, "old", f"{items[5]} {items[0]}"),
        (2, None, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "digest long, leaks string, body string")
    )
    result_df = find_leaks(
        docs_df, benchmark_df, block_bytes=block_bytes, text_column="body"
    )
    assert result_df.columns == docs_df.columns
    assert result_df.drop("leaks").exceptAll(docs_df.drop("leaks")).isEmpty()
    expected = [[(0, 0, 40), (5, 0, 20)], [(2, 0, 20)], [(2, 0, 20)], []]
    assert [row.leaks for row in result_df.orderBy("digest").collect()] == expected


def test_broadcasts_large_benchmark_one_block_at_a_time(spark, prose, monkeypatch):
    events = []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext, "broadcast", lambda *a: events.append("sent") or broadcast(*a)
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda *a: events.append("withdrawn") or destroy(*a)
    )
    items = [prose.text(20) for _ in range(30)]
    block_bytes = sum(map(len, items)) // 3 + 1
    matches = leaks(spark, items, list(enumerate(items)), block_bytes=block_bytes)
    assert matches == [[(item_id, 0, 20)] for item_id in range(30)]
    assert events == ["sent", "withdrawn"] * 3


def test_skips_edit_distance_for_items_sharing_only_a_common_phrase(prose, monkeypatch):
    phrase = "which of the following".split()
    items = [[*phrase, *prose.words(16)] for _ in range(500)]
    table = pa.table({"id": range(500), "text": list(map(" ".join, items))})
    compared_patterns = []

    def closest_passage_spy(pattern, text):
        compared_patterns.append(pattern)
        return closest_passage(pattern, text)

    # Four edits reach the maximum edit distance and leave the phrase as the only intact segment.
    with_substitutions = [
        "x" if i in (5, 9, 13, 17) else word for i, word in enumerate(items[7])
    ]
    with_insertions = [
        f"x {word}" if i in (5, 9, 13, 17) else word for i, word in enumerate(items[8])
    ]
    texts = [
        with_substitutions,
        with_insertions,
        [*prose.words(50), *phrase, *prose.words(50)],
    ]
    monkeypatch.setattr(decontamination, "closest_passage", closest_passage_spy)
    matches = decontamination._SegmentIndex(table, 0.2, 5).search(
        pa.array(map(" ".join, texts))
    )
    matches = [
        [(leak["item_id"], leak["distance"]) for leak in row]
        for row in matches.to_pylist()
    ]
    assert matches == [[(7, 4)], [(8, 4)], []] and len(compared_patterns) == 2
