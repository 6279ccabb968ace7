"""Test the per-class language models against reference implementations and on unseen documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import executed_plans, frame, values
from wakeline.llm.kneser_ney import SHARED_SLOTS, WORD_BITS, BigramEncoder
from wakeline.llm.toxicity import (
    SignificanceThresholds,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)
from wakeline.scaling import skew
from wakeline.session import session_settings

LABELS_SCHEMA = "doc_id bigint, toxic int"
ZERO_THRESHOLDS = SignificanceThresholds(0, 0)
# Synthetic insults. The last is toxic only as a bigram; each of its words is harmless alone.
INSULTS = ("Grobnik", "snurfle!", "SKRAWK", "wet sock")


def sample_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randrange(40, 200)).split(" ")
    insults = rng.choices(INSULTS, k=2 + len(words) // 50) if doc_id % 5 == 0 else []
    for phrase in (*insults, "wet day", "one sock"):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def fit_sample_model(spark, **options):
    rows = [(doc_id, sample_text(doc_id)) for doc_id in range(100, 400)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(7, 0), (3, 0), (5, 0), (5, 0), (9, None), (None, 1), (4040, 1)]
    docs = make_edge_case_documents(spark, rows + EDGE_CASE_ROWS)
    return fit_toxicity_model(docs, frame(spark, labels, LABELS_SCHEMA), **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit_sample_model(spark)


def test_drops_unseen_toxic_documents_and_keeps_clean_ones(spark, model):
    unseen_df = documents(
        spark, [(doc_id, sample_text(doc_id)) for doc_id in range(1000, 1300)]
    )
    filtered_df = drop_toxic(unseen_df.coalesce(2), model)
    is_clean = [doc_id % 5 > 0 for doc_id in values(filtered_df, "doc_id")]
    assert all(is_clean)
    assert len(is_clean) >= 0.99 * 240
    assert filtered_df.columns == unseen_df.columns


def test_prediction_depends_on_word_order(spark, model):
    rows = [
        (0, f"{generate_text(0, 30)} wet sock"),
        (1, f"{generate_text(0, 30)} sock wet"),
    ]
    assert values(
        with_toxicity(documents(spark, rows), model), "predicted", by="doc_id"
    ) == [1, 0]


@pytest.mark.parametrize("context", ["wet", "grobnik", "the", "unheard"])
def test_probabilities_sum_to_one_per_class(model, context):
    classes = model.classes
    word_ids = np.arange(SHARED_SLOTS)
    known_ids = np.append(
        classes.word_terms.keys, classes.pair_terms.keys % (1 << WORD_BITS)
    )
    word_ids[known_ids % SHARED_SLOTS] = known_ids
    context_id = int(BigramEncoder().encode(pa.array([context])).values[0])
    totals = classes.probabilities((context_id << WORD_BITS) | word_ids).sum(axis=0)
    assert totals == pytest.approx([1, 1], abs=1e-5)


def kneser_ney_log_likelihood(text, class_bigrams, other_bigrams, discount=0.75):
    """Return the mean log-probability of a text, given the bigram counts of both classes."""

    def interpolate(counts, word, backoff_prob):
        total = sum(counts.values())
        backoff_mass = sum(min(count, discount) for count in counts.values())
        return (
            (max(counts[word] - discount, 0) + backoff_mass * backoff_prob) / total
            if total
            else backoff_prob
        )

    contexts, other_contexts = (
        Counter(word for _, word in bigrams)
        for bigrams in (class_bigrams, other_bigrams)
    )
    shared_counts = Counter({word: discount for word in contexts})
    shared_counts.update({word: discount for word in other_contexts})
    log_probs = []
    for prev_word, word in extract_bigrams(text):
        next_word_counts = Counter(
            {
                second: n
                for (first, second), n in class_bigrams.items()
                if first == prev_word
            }
        )
        unigram_prob = interpolate(
            contexts, word, interpolate(shared_counts, word, 1 / SHARED_SLOTS)
        )
        log_probs.append(math.log(interpolate(next_word_counts, word, unigram_prob)))
    return sum(log_probs) / len(log_probs)


def extract_bigrams(text):
    words = text.split()
    return list(zip([None, *words], [*words, None]))


def test_zero_thresholds_match_standard_kneser_ney(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefgh"[n % 2 :][:7], k=n)) for n in range(14)]
    docs = documents(spark, list(enumerate([*texts, "z a z", None]))).coalesce(2)
    labels = frame(spark, [(n, n % 2) for n in range(12)], LABELS_SCHEMA)
    scored_df = with_toxicity(
        docs, fit_toxicity_model(docs, labels, bars=ZERO_THRESHOLDS)
    )

    counts = [
        Counter(p for text in texts[label:12:2] for p in extract_bigrams(text))
        for label in (0, 1)
    ]
    expected = [
        [
            kneser_ney_log_likelihood(text, *ordered_counts)
            for ordered_counts in (counts, counts[::-1])
        ]
        for text in [*texts, "z a z", ""]
    ]
    actual = values(
        scored_df, "ordinary_log_likelihood", "toxic_log_likelihood", by="doc_id"
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


def fit_reference_model(texts_by_class, discount=0.75):
    """Return a function computing per-class ``P(word | prev_word)`` at the default thresholds."""
    bigram_counts = [
        Counter(bigram for text in texts for bigram in extract_bigrams(text))
        for texts in texts_by_class
    ]
    contexts = [Counter(word for _, word in counts) for counts in bigram_counts]
    doc_ngrams = [
        [{*extract_bigrams(text), *text.split(), None} for text in texts]
        for texts in texts_by_class
    ]

    def is_distinctive(ngram):
        doc_freqs = [sum(ngram in doc for doc in docs) for docs in doc_ngrams]
        observed = np.array(
            [[n, len(docs) - n] for n, docs in zip(doc_freqs, doc_ngrams)]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        g_statistic = 2 * sum(
            n * math.log(n / e) for n, e in zip(observed.flat, expected.flat) if n
        )
        ordinary_rate, toxic_rate = observed[:, 0] / observed.sum(axis=1)
        return toxic_rate > 2 * ordinary_rate and g_statistic >= (
            7.88 if toxic_rate >= 0.05 else 12.12
        )

    def filter_and_discount(counts):
        return Counter(
            {key: n - discount for key, n in counts.items() if is_distinctive(key)}
        )

    bigram_terms = list(map(filter_and_discount, bigram_counts))
    word_terms = list(map(filter_and_discount, contexts))
    shared_counts = contexts[0] + contexts[1] - word_terms[0] - word_terms[1]
    uniform_mass = discount * len(shared_counts) / SHARED_SLOTS

    def probability(label, prev_word, word):
        shared_prob = (
            max(shared_counts[word] - discount, 0) + uniform_mass
        ) / shared_counts.total()
        all_bigrams = bigram_counts[label]
        selected_bigrams = bigram_terms[label]
        selected_words = word_terms[label]
        unigram_prob = shared_prob + (
            selected_words[word] - selected_words.total() * shared_prob
        ) / len(all_bigrams)
        total, selected_mass = (
            sum(c[p] for p in c if p[0] == prev_word)
            for c in (all_bigrams, selected_bigrams)
        )
        return unigram_prob + (
            selected_bigrams[prev_word, word] - selected_mass * unigram_prob
        ) / max(total, 1)

    return probability


def test_default_model_matches_reference_and_scans_corpus_once(spark, tmp_path):
    rng, rows = random.Random(1), []
    for n in range(330):
        words = rng.choices("abcdefghijklmnop", k=12)
        words += rng.choices(["yuck", "a b", "ugh", f"ew{n % 23}"], k=2) * (
            n % 6 == 0 or n == 1
        )
        rows.append((n, " ".join(rng.sample(words, len(words)))))
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    labels = frame(spark, [(n, int(n % 6 == 0)) for n in range(300)], LABELS_SCHEMA)
    with executed_plans(spark) as plans:
        model = fit_toxicity_model(docs, labels)
    assert "".join(plans).count("FileScan") == 1

    texts_by_class = [
        [text for n, text in rows[:300] if (n % 6 == 0) == label] for label in (0, 1)
    ]
    probability = fit_reference_model(texts_by_class)
    expected = [
        [
            np.mean([math.log(probability(label, *p)) for p in extract_bigrams(text)])
            for label in (0, 1)
        ]
        for _, text in rows
    ]
    likelihood_cols = "ordinary_log_likelihood", "toxic_log_likelihood"
    actual = values(with_toxicity(docs, model), *likelihood_cols, by="doc_id")
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


@pytest.mark.parametrize("n_rows", [2_700, 90_000])
def test_detects_insult_seen_in_three_texts_regardless_of_training_size(spark, n_rows):
    # Every ninth text is toxic. Each synthetic rare insult appears in three to eight of those.
    rare_insults = [f"zork{n}" for n in range(3, 9) for _ in range(n)]
    ids = range(n_rows)
    insult_by_id = dict(zip(ids[::9], [*rare_insults, *INSULTS[:3] * n_rows]))
    rows = [
        (
            n,
            f"{generate_text(n, 6)} {insult_by_id.get(n, '')} {generate_text(n + n_rows, 6)}",
        )
        for n in ids
    ]
    labels = frame(spark, [(n, int(n in insult_by_id)) for n in ids], LABELS_SCHEMA)
    model = fit_toxicity_model(documents(spark, rows), labels)
    unseen_rows = [
        (n, f"{generate_text(f'a{n}', 6)} zork{n} {generate_text(f'b{n}', 6)}")
        for n in range(2, 9)
    ]
    predicted = values(
        with_toxicity(documents(spark, unseen_rows), model), "predicted", by="doc_id"
    )
    assert predicted == [0] + [1] * 6


def test_join_based_scoring_matches_in_memory_scoring(spark, model, monkeypatch):
    unseen_rows = [(doc_id, sample_text(doc_id)) for doc_id in range(1000, 1030)]
    docs = make_edge_case_documents(
        spark,
        [
            (0, f"{generate_text(0, 30)} wet sock"),
            *unseen_rows,
            unseen_rows[0],
            *EDGE_CASE_ROWS,
        ],
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    in_memory_df = with_toxicity(docs, model)
    stored_model = fit_sample_model(spark, max_expressions=3)
    assert not stored_model.stored.terms.is_small
    with session_settings(spark, {skew.MAX_GROUP_ROWS: "20"}):
        joined_df = with_toxicity(docs, stored_model)
    assert joined_df.columns == in_memory_df.columns
    score_cols = (
        "ordinary_log_likelihood",
        "toxic_log_likelihood",
        "score",
        "predicted",
    )
    actual, expected = (
        sorted(df.select(*score_cols).collect()) for df in (joined_df, in_memory_df)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def get_words_in_model(spark, texts, words):
    """Fit a model on toxic ``texts`` and return a mask of the ``words`` in its vocabulary."""
    docs = documents(spark, list(enumerate(texts))).coalesce(2)
    labels = frame(spark, [(n, 1) for n in range(len(texts))], LABELS_SCHEMA)
    known_ids = fit_toxicity_model(
        docs, labels, bars=ZERO_THRESHOLDS
    ).classes.word_terms.keys
    return np.isin(BigramEncoder().encode(pa.array(words)).values, known_ids)


def test_distinct_texts_sharing_a_long_passage_are_not_deduplicated(spark):
    markers = [f"q{n}" for n in range(60)]
    texts = [
        f"{generate_text(0, 120)} {generate_text(n + 1, 40)} {marker}"
        for n, marker in enumerate(markers)
    ]
    assert get_words_in_model(spark, texts, markers).all()


def test_near_duplicates_are_counted_once(spark):
    markers = [f"q{n}" for n in range(10)]
    assert (
        get_words_in_model(
            spark, [f"{generate_text(0, 900)} {marker}" for marker in markers], markers
        ).sum()
        == 1
    )


def test_scores_all_edge_case_rows(spark, model):
    scored_df = with_toxicity(make_edge_case_documents(spark), model)
    rows = scored_df.select("doc_id", "score", "predicted").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (3, 7)}) == 1
    assert_extra_columns_preserved(scored_df, "score")


def test_model_fit_on_empty_corpus_predicts_non_toxic(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), frame(spark, [(1, 1)], LABELS_SCHEMA)
    )
    scored_df = with_toxicity(documents(spark, [(1, "grobnik")]), empty_model)
    assert values(scored_df, "score", "predicted") == [(0.5, 0)]
    assert with_toxicity(documents(spark, []), empty_model).collect() == []
