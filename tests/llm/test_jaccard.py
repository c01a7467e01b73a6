from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreflow.llm import jaccard, signature_tree
from scoreflow.llm.arrays import RaggedArray, lengths_to_offsets
from scoreflow.llm.families import find_families
from scoreflow.llm.frames import ScratchSpace
from scoreflow.llm.jaccard import drop_near_duplicates, jaccard_join
from scoreflow.llm.links import connected_components
from scoreflow.llm.signature_tree import SetCollection, SignatureTree
from tests.llm.corpora import (
    reference_components,
    documents,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(sets, similarity):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= similarity * len(a | b)
    ]


def make_set_collection(sets):
    values = np.array([token for tokens in sets for token in tokens], np.int64)
    return SetCollection(RaggedArray(values, lengths_to_offsets(list(map(len, sets)))))


@pytest.mark.parametrize(
    "width, similarity, slice_rows",
    [(3, "0.9", 1024), (5, "0.8", 8), (1, "0.5", 32), (2, "1", 64)],
)
def test_join_matches_brute_force_comparison(
    spark, prose, width, similarity, slice_rows
):
    texts = [None, "", " \n", "One", "one ", "É", "é", "two words", "TWO\twords"]
    for length in [3, 8, 15, 17, 31, 33, 62, 66, 127, 131, 260, 520]:
        base = prose.text(length)
        texts += [base, *(prose.edited(base, edits) for edits in (0, 1, 1, 2, 3, 5, 9))]
        texts += [
            f"{base} {prose.text(max(1, length // divisor))}" for divisor in (4, 9, 10)
        ]
    cluster_base = prose.text(90)
    shared_prefix = prose.text(60)
    texts += [prose.edited(cluster_base, prose.randint(0, 3)) for _ in range(80)]
    texts += [f"{shared_prefix} {prose.text(prose.randint(1, 60))}" for _ in range(40)]
    chain_words = prose.words(200)
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 100, 4)]
    prose.shuffle(texts)

    join = partial(
        jaccard_join,
        documents(spark, texts),
        width,
        float(similarity),
        slice_rows=slice_rows,
    )
    sets = [shingles(text, width) for text in texts]
    expected = reference_components(
        range(len(texts)), similar_pairs(sets, Fraction(similarity))
    )
    assert sorted(join().collect()) == [
        (i, len(sets[i]), *expected[i]) for i in expected
    ]
    components = [(i, len(sets[i]), expected[i][1]) for i in expected]
    assert sorted(join(count_links=False).collect()) == components


@pytest.mark.parametrize("count_links, edits", [(True, 2), (False, 4)])
def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, prose, tiled_rows, count_links, edits
):
    base = prose.text(200)
    tiled_row_counts = tiled_rows(jaccard)
    texts = [base, *(prose.edited(base, edits) for _ in range(2_999))]
    result_df = jaccard_join(
        documents(spark, texts), slice_rows=16, count_links=count_links
    )
    assert {row.component_id for row in result_df.collect()} == {0}
    assert not count_links or {row.n_links for row in result_df.collect()} == {2_999}
    # All-pairs tiling would replicate each text 188 times for every large block containing it.
    assert sum(tiled_row_counts) < 5 * len(texts)


@pytest.mark.parametrize("all_linked", [True, False])
def test_family_excludes_sets_without_guaranteed_links(spark, all_linked):
    # 100 shingles allow a total drift of 20; a removed shingle costs 1 and an added one 0.8.
    changes = [(0, 0)] * 9 + [(10, 0), (2, 10)]
    changes += [(11, 0), (0, 13), (20, 0), (0, 25), (21, 0), (0, 26)]
    rows = [
        (i, 1, list(range(removed, 100 + added)))
        for i, (removed, added) in enumerate(changes)
    ]
    sets_df = spark.createDataFrame(rows, "id long, copies long, shingles array<long>")
    sets_df = sets_df.selectExpr("*", "size(shingles) AS size")
    with ScratchSpace(spark) as scratch:
        group_df = sets_df.selectExpr("id", "0L AS family")
        family_df = find_families(
            group_df, sets_df, Fraction(4, 5), scratch, all_linked=all_linked
        )
        assert sorted(row.id for row in family_df.collect()) == list(
            range(11 if all_linked else 15)
        )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, prose):
    long_text = prose.text(150_000)
    texts = ["a b c d e f g h i j", "a b c d e f g h i", "a b c d e f g h"]
    texts += [
        long_text,
        prose.edited(long_text, 20),
        long_text + " " + prose.text(150_000, "bb"),
    ]
    result_df = jaccard_join(documents(spark, texts), 1, 0.9).orderBy("doc_id")
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2, 3, 3, 5]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark, prose):
    a, b = prose.text(200), prose.text(200)
    rows = [(5, a), (2, prose.edited(a, 1)), (7, b), (7, b), (7, "short"), (9, b)]
    rows += [(None, a), (None, a), (3, None), (4, None), (6, "")]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        2,
        3,
        4,
        6,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    df = jaccard_join(documents(spark, []))
    assert (
        df.columns == ["doc_id", "n_shingles", "n_links", "component_id"]
        and df.isEmpty()
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=40),
    st.fractions("1/10", 1, max_denominator=10),
)
def test_pruning_preserves_all_similar_pairs(sets, similarity):
    tree = SignatureTree(make_set_collection(sets), np.arange(len(sets)))
    candidates = [
        tuple(sorted(pair)) for pair in zip(*tree.candidates(tree, similarity))
    ]
    assert sorted(candidates) == similar_pairs(sets, similarity)


def test_signature_bit_collisions_cause_no_false_negatives(prose, monkeypatch):
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", 0)
    bases = [prose.sample(range(5_000), 60) for _ in range(30)]
    sets = [set(base[prose.randint(0, 8) :]) for base in bases for _ in range(3)]
    collection = make_set_collection(sets)
    tree = SignatureTree(collection, np.arange(len(sets)))
    left, right = tree.candidates(tree, Fraction(9, 10))
    assert set(similar_pairs(sets, Fraction(9, 10))) <= {
        tuple(sorted(p)) for p in zip(left, right)
    }
    assert collection.overlaps(left, right).tolist() == [
        len(sets[a] & sets[b]) for a, b in zip(left, right)
    ]


def test_subtrees_of_disjoint_sets_are_pruned(monkeypatch):
    pair_counts = []
    may_link = signature_tree._may_link

    def may_link_spy(left, right, pairs, similarity):
        pair_counts.append(pairs.shape[1])
        return may_link(left, right, pairs, similarity)

    monkeypatch.setattr(signature_tree, "_may_link", may_link_spy)
    sets = [
        set(range(100 * group, 100 * group + 50))
        for group in range(128)
        for _ in range(8)
    ]
    tree = SignatureTree(make_set_collection(sets), np.arange(len(sets)))
    tree.candidates(tree, Fraction(9, 10))
    assert sum(pair_counts) < len(sets) ** 2 / 20


def test_connected_components_of_long_chain_and_large_star(spark, prose):
    chain = prose.sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 2_000)),
        (7, 7),
    ]
    with ScratchSpace(spark) as scratch:
        result_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        expected = dict.fromkeys(range(101, 400), 100)
        expected |= dict.fromkeys([*range(1_001, 2_000), 5_000], 1_000)
        assert sorted(result_df.collect()) == sorted(expected.items())
