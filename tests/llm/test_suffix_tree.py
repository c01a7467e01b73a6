from collections import Counter, defaultdict
from functools import cache
from math import log, log10

import pytest
from py4j.protocol import Py4JJavaError

from scoreflow.llm import suffix_tree
from scoreflow.llm.suffix_tree import GrowthParams, SuffixTree
from tests.llm.corpora import documents, with_conflicting_columns, split_words

BOUNDARY_TOKEN = " "


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of `SuffixTree` that works token by token."""

    def __init__(self, texts, growth):
        self.growth = growth
        self.counts = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:]][token] += 1
        self.tokens = self.counts[()].total()
        self.is_retained = cache(self.is_retained)

    def events(self, text):
        tokens = [BOUNDARY_TOKEN, *split_words(text), BOUNDARY_TOKEN]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.growth.max_depth) : i]), tokens[i]

    def smoothed(self, counts, context, token):
        discounted_count = max(counts[token] - 1, 0)
        backoff_mass = len(counts) + self.growth.prior
        return (discounted_count + backoff_mass * self.chance(context[1:], token)) / (
            counts.total() + self.growth.prior
        )

    def is_retained(self, context):
        counts = self.counts[context]
        if counts.total() < self.growth.min_count:
            return False
        gain = 0
        for token, n in counts.items():
            leave_one_out_prob = self.smoothed(
                counts - Counter([token]), context, token
            )
            gain += n * log(leave_one_out_prob / self.chance(context[1:], token))
        return gain >= self.growth.min_divergence * counts.total()

    def chance(self, context, token):
        while context and not self.is_retained(context):
            context = context[1:]
        if context:
            return self.smoothed(self.counts[context], context, token)
        return (self.counts[()][token] + 0.1) / (
            self.tokens + 0.1 * (len(self.counts[()]) + 1)
        )

    def score(self, text):
        events = list(self.events(text))
        return (
            len(events),
            sum(token in self.counts[()] for _, token in events),
            pytest.approx(sum(log10(self.chance((), token)) for _, token in events)),
            pytest.approx(sum(log10(self.chance(*event)) for event in events)),
        )


@pytest.fixture
def texts(prose):
    """Return texts mixing noise with phrases whose last word depends on the previous 1-3 words."""
    phrases = ["New York", "a x b", "c x d", "p q r s", "t q r u", "é É"]
    segments = [
        [prose.choice(phrases), prose.text(prose.randint(0, 3))] for _ in range(1_500)
    ]
    return [" ".join(sum(segments[i : i + 6], [])) for i in range(0, 1_500, 6)]


@pytest.mark.parametrize(
    "growth, broadcast_share",
    [(GrowthParams(), 2e-6), (GrowthParams(max_depth=4, min_share=0.004), 0.01)],
)
def test_scores_match_reference_implementation(
    spark, texts, monkeypatch, growth, broadcast_share
):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", broadcast_share)
    training = [*texts[:200], texts[0], None, ""]
    eval_texts = [*texts[190:], None, "", "unheard of"]
    tree = SuffixTree.fit(with_conflicting_columns(documents(spark, training)), growth)
    reference = ReferenceSuffixTree(training, growth)
    assert (tree.train_tokens, tree.vocabulary) == (
        reference.tokens,
        len(reference.counts[()]),
    )
    retained_count = sum(
        map(reference.is_retained, list(reference.counts.keys() - {()}))
    )
    assert tree.contexts.where("retained AND depth > 0").count() == retained_count

    actual = sorted(
        tree.score(with_conflicting_columns(documents(spark, eval_texts))).collect()
    )
    assert actual == [(i, *reference.score(text)) for i, text in enumerate(eval_texts)]
    assert all(row.score > row.base_score for row in actual[10:60])


def test_learns_repeated_passage_below_min_share(spark, texts, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", 0.02)
    monkeypatch.setattr(suffix_tree, "_BUCKET_TOKENS", 500, raising=False)
    monkeypatch.setattr(suffix_tree, "_MAX_FILTER_WORDS", 2, raising=False)
    passages = ["one two three four", "five two three six"]
    training = [*texts, *passages * 3]
    growth = GrowthParams(min_share=0.05)
    tree = SuffixTree.fit(documents(spark, training), growth)
    reference = ReferenceSuffixTree(training, growth)
    assert reference.is_retained(("one",)) and reference.is_retained(
        ("one", "two", "three")
    )

    eval_texts = [*passages, "one two three six", *texts[:20]]
    actual = sorted(tree.score(documents(spark, eval_texts)).collect())
    assert actual == [(i, *reference.score(text)) for i, text in enumerate(eval_texts)]
    assert actual[0].score > actual[2].score


def test_model_retains_only_informative_contexts_and_probabilities_sum_to_one(texts):
    reference = ReferenceSuffixTree(texts, GrowthParams())
    assert all(map(reference.is_retained, [("new",), ("a", "x"), ("p", "q", "r")]))
    assert not reference.is_retained(("a", "x", "b"))
    for context in [
        (),
        (BOUNDARY_TOKEN,),
        ("york",),
        ("p", "q", "r"),
        ("never", "c", "x"),
    ]:
        outcomes = [*reference.counts[()], "any unknown word"]
        assert sum(
            reference.chance(context, token) for token in outcomes
        ) == pytest.approx(1)


def test_handles_long_texts_null_or_duplicate_ids_and_empty_input(spark):
    rows = [(1, "a b " * 400_000), (None, "a"), (None, "a"), (2, "b"), (2, "b b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tree = SuffixTree.fit(df)
    actual = Counter(tree.score(df).select("doc_id", "n_tokens").collect())
    assert actual == {(1, 800_001): 1, (None, 2): 2, (2, 2): 1, (2, 3): 1}
    assert tree.score(documents(spark, [])).isEmpty()
    empty_tree = SuffixTree.fit(documents(spark, []))
    assert empty_tree.score(documents(spark, ["a b"])).collect() == [(0, 3, 0, 0, 0)]


def shuffle_records_written(store, stage_id):
    """Return the number of shuffle records a stage wrote, or 0 if it is not in the status store.

    Long sessions evict skipped stages, which write nothing, before any stage that has just run.
    """
    try:
        return store.lastStageAttempt(stage_id).shuffleWriteRecords()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "NoSuchElementException":
            raise
        return 0


def run_and_count_shuffled_rows(spark, action):
    """Run `action` and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "counted")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("counted"))
    stage_ids = {i for job in jobs for i in job.stageIds}
    store = sc._jsc.sc().statusStore()
    return result, sum(
        shuffle_records_written(store, stage_id) for stage_id in stage_ids
    )


def test_rare_keys_are_shuffled_in_batches_instead_of_individual_rows(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", 1.0)
    tree = SuffixTree.fit(documents(spark, texts))
    reference = ReferenceSuffixTree(texts, GrowthParams())
    scores_df, n_shuffled = run_and_count_shuffled_rows(
        spark, lambda: tree.score(documents(spark, texts * 8))
    )
    expected = list(map(reference.score, texts)) * 8
    assert sorted(scores_df.collect()) == [
        (i, *scores) for i, scores in enumerate(expected)
    ]
    assert 0 < n_shuffled < sum(n_tokens for n_tokens, *_ in expected) / 10


def test_load_rejects_tree_with_incompatible_key_format(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"train_tokens": 1, "vocabulary": 1}')
    with pytest.raises(ValueError, match="fit it again"):
        SuffixTree.load(spark, str(tmp_path))
