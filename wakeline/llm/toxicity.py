"""Score toxicity by the log-likelihood ratio between a toxic and a non-toxic language model.

Spark counts the unigrams and bigrams in all labelled documents and derives the
:mod:`wakeline.llm.kneser_ney` terms from them. Every worker keeps the most frequent terms in memory,
so a small model scores without a shuffle. The rest are stored in a table and joined to the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    limit_arrow_batch_size,
    iter_text_chunks,
    sanitize_utf8,
)
from wakeline.llm.columns import unique_column_name, with_struct_fields
from wakeline.llm.copies import deduplicate_examples
from wakeline.llm.kneser_ney import (
    ANY_WORD,
    SHARED_SLOTS,
    WORD_BITS,
    WORD_MASK,
    ClassModels,
    BigramEncoder,
)
from wakeline.llm.stored_terms import StoredTerms
from wakeline.llm.training import Calibration, get_labelled_texts
from wakeline.scaling.workspace import materialize, materialize_with_counts

THRESHOLD = 0.7
# Minimum effect size, since any small difference is significant given enough examples.
MIN_LIFT = 2
# In nats per word: about one strongly toxic word in five hundred.
GAP_SCALE = 0.02
# Occurrence count and document frequency per n-gram, for class 0 (non-toxic) and class 1 (toxic).
COUNTS_SCHEMA = "gram bigint, n0 bigint, n1 bigint, docs0 bigint, docs1 bigint"
SCORES_SCHEMA = "ordinary_log_likelihood double, toxic_log_likelihood double, score double, predicted int"


@dataclass(frozen=True)
class SignificanceThresholds:
    """G-test critical values for significant n-grams, independent of the number of labels.

    ``general`` corresponds to p = 0.0005 and ``common`` to p = 0.005. The lower threshold applies
    to n-grams found in at least ``common_share`` of the toxic documents: few qualify at any corpus
    size, which limits false positives from multiple testing. Thresholds of 0 keep per-class counts
    for every n-gram.
    """

    general: float = 12.12
    common: float = 7.88
    common_share: float = 0.05

    def are_met(self, n_ordinary: int, n_toxic: int) -> Column:
        """Test a ``COUNTS_SCHEMA`` row for significance, given the document count of each class."""
        is_common = F.col("docs1") >= self.common_share * n_toxic
        threshold = F.least(F.lit(self.general), F.when(is_common, self.common))
        return _g_statistic(n_ordinary, n_toxic) >= threshold


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, and the calibration that maps their log-likelihood ratio to a score.

    ``stored`` contains any terms that are not held in memory by ``classes``.
    """

    classes: ClassModels
    usual_gap: float = 0.0
    calibration: Calibration = Calibration()
    stored: StoredTerms | None = None

    def margins(self, log_ratios: np.ndarray) -> np.ndarray:
        """Rescale log-likelihood ratios so outliers from very short texts do not dominate the fit."""
        return np.arcsinh((log_ratios - self.usual_gap) / GAP_SCALE)


def _count_chunk(bigrams: RaggedArray, is_toxic: np.ndarray) -> pa.RecordBatch:
    unigrams = (ANY_WORD << WORD_BITS) | (bigrams.values & WORD_MASK)
    ngrams = pa.array(np.concatenate((bigrams.values, unigrams))).dictionary_encode()
    doc_indices = np.tile(bigrams.row_numbers(), 2)
    bins = 2 * ngrams.indices.to_numpy().astype(np.int64) + is_toxic[doc_indices]
    bin_doc_keys = np.sort(bins * len(is_toxic) + doc_indices)
    unique_bins_per_doc = bin_doc_keys[np.diff(bin_doc_keys, prepend=-1) > 0] // len(
        is_toxic
    )
    n_bins = 2 * len(ngrams.dictionary)
    n0, n1 = np.bincount(bins, minlength=n_bins).reshape(-1, 2).T
    docs0, docs1 = np.bincount(unique_bins_per_doc, minlength=n_bins).reshape(-1, 2).T
    return pa.record_batch(
        {"gram": ngrams.dictionary, "n0": n0, "n1": n1, "docs0": docs0, "docs1": docs1}
    )


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Count the unigrams and bigrams in ``text`` by boolean ``label``, as ``COUNTS_SCHEMA`` rows."""
    encoder = WorkerSingleton(BigramEncoder)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["label"].to_numpy(zero_copy_only=False)
            for rows, texts in iter_text_chunks(batch["text"]):
                yield _count_chunk(encoder.get().pairs(texts), is_toxic[rows])

    chunk_counts = examples.select("text", "label").mapInArrow(
        count_partition, COUNTS_SCHEMA
    )
    return chunk_counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in chunk_counts.columns[1:])
    )


def _g_statistic(n_ordinary: int, n_toxic: int) -> Column:
    """Return the G statistic if an n-gram's lift in toxic documents exceeds ``MIN_LIFT``, else 0.

    N-grams specific to non-toxic documents, such as boilerplate, must not offset toxic content.
    """

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / max(n_docs, 1))).otherwise(0.0)
            for count in (doc_freq, n_docs - doc_freq)
        )

    ordinary_freq = F.col("docs0")
    toxic_freq = F.col("docs1")
    per_class_ll = log_likelihood(ordinary_freq, n_ordinary) + log_likelihood(
        toxic_freq, n_toxic
    )
    log_ratio = F.abs(
        per_class_ll - log_likelihood(ordinary_freq + toxic_freq, n_ordinary + n_toxic)
    )
    exceeds_min_lift = toxic_freq / max(n_toxic, 1) > MIN_LIFT * ordinary_freq / max(
        n_ordinary, 1
    )
    return F.when(exceeds_min_lift, 2 * log_ratio).otherwise(0.0)


def _stack_class_columns(table: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack(
        [table[f"{prefix}{class_id}"].to_numpy() for class_id in (0, 1)]
    )


def _estimate_model(
    examples: DataFrame,
    discount: float,
    bars: SignificanceThresholds,
    max_expressions: int,
) -> ToxicityModel:
    class_sizes = dict(examples.groupBy("label").count().collect())
    counts = count_ngrams(examples).select(
        F.shiftright("gram", WORD_BITS).alias("context"),
        F.col("gram").bitwiseAND(WORD_MASK).alias("word"),
        bars.are_met(class_sizes.get(False, 0), class_sizes.get(True, 0)).alias(
            "stands_out"
        ),
        "n0",
        "n1",
    )
    # Aggregate all non-significant bigrams into one row per word in a single pass.
    is_unigram = F.col("context") == ANY_WORD
    is_significant = F.col("stands_out")
    context_key = F.when(is_unigram | is_significant, F.col("context")).alias("context")
    aggregated = materialize(
        counts.groupBy("word", context_key).agg(
            F.bool_or("stands_out").alias("stands_out"),
            *(F.sum(f"n{c}").alias(f"n{c}") for c in (0, 1)),
            *(
                F.count_if(~is_unigram & (F.col(f"n{c}") > 0)).alias(f"contexts{c}")
                for c in (0, 1)
            ),
        )
    )

    unigrams = aggregated.groupBy("word").agg(
        F.bool_or(is_unigram & is_significant).alias("is_distinctive"),
        F.sum(F.when(is_unigram, F.col("n0") + F.col("n1"))).alias("uses"),
        *(F.sum(f"contexts{c}").alias(f"contexts{c}") for c in (0, 1)),
    )
    significant_counts = [
        F.when(F.col("is_distinctive"), F.col(f"contexts{c}")).otherwise(0)
        for c in (0, 1)
    ]
    by_slot = unigrams.groupBy((F.col("word") % SHARED_SLOTS).alias("slot"))
    slots = by_slot.agg(
        *(F.sum(f"contexts{c}").alias(f"contexts{c}") for c in (0, 1)),
        *(
            _discounted_sum(significant_counts[c], discount).alias(f"own{c}")
            for c in (0, 1)
        ),
    ).toArrow()
    contexts = _stack_class_columns(slots, "contexts")
    discounted = _stack_class_columns(slots, "own")
    n_bigrams = np.maximum(contexts.sum(axis=0), 1)
    backoff_counts = np.bincount(
        slots["slot"].to_numpy(), (contexts - discounted).sum(axis=1), SHARED_SLOTS
    )
    class_models = ClassModels.back_off(
        1 - discounted.sum(axis=0) / n_bigrams, backoff_counts, discount
    )

    totals = (
        aggregated.where(is_unigram)
        .select("word", "n0", "n1")
        .toDF("context", "total0", "total1")
    )
    bigrams = aggregated.where(~is_unigram).join(totals, "context")
    terms = _build_terms(
        bigrams, unigrams.where("is_distinctive"), n_bigrams.tolist(), discount
    )
    terms, (n_terms,) = materialize_with_counts(terms, F.count("*"))
    if n_terms <= max_expressions:
        return ToxicityModel(class_models.with_terms(terms.toArrow()))
    top_terms = materialize(terms.orderBy(F.desc("uses"), "key").limit(max_expressions))
    tail_terms = terms.drop("uses").join(top_terms.select("key"), "key", "left_anti")
    return ToxicityModel(
        class_models.with_terms(top_terms.toArrow()), stored=StoredTerms.of(tail_terms)
    )


def _discounted_sum(counts: Column, discount: float) -> Column:
    return F.sum(counts) - discount * F.count_if(counts > 0)


def _build_terms(
    bigrams: DataFrame, unigrams: DataFrame, n_bigrams: list[int], discount: float
) -> DataFrame:
    """Build the rows for :meth:`ClassModels.with_terms`, with training frequencies in ``uses``."""

    def discounted_probability(count_col: str, total: Column | int) -> Column:
        return F.greatest(F.col(count_col) - discount, F.lit(0.0)) / total

    totals = [F.greatest(f"total{c}", F.lit(1)) for c in (0, 1)]
    context = F.shiftleft("context", WORD_BITS)
    bigram_terms = bigrams.select(
        context + F.col("word"),
        *(discounted_probability(f"n{c}", totals[c]) for c in (0, 1)),
        F.col("n0") + F.col("n1"),
    )
    backoff_terms = bigrams.groupBy(context + ANY_WORD).agg(
        *(
            1 - _discounted_sum(F.col(f"n{c}"), discount) / F.max(totals[c])
            for c in (0, 1)
        ),
        F.max(F.col("total0") + F.col("total1")),
    )
    unigram_terms = unigrams.select(
        F.col("word") + (ANY_WORD << WORD_BITS),
        *(discounted_probability(f"contexts{c}", n_bigrams[c]) for c in (0, 1)),
        "uses",
    )
    return (
        bigram_terms.union(backoff_terms)
        .union(unigram_terms)
        .toDF("key", "term0", "term1", "uses")
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    discount: float = 0.75,
    bars: SignificanceThresholds = SignificanceThresholds(),
    max_expressions: int = 500_000,
    max_calibration_rows: int = 20_000,
) -> ToxicityModel:
    """Train on the ``text`` of all documents whose ``doc_id`` has a label: 1 for toxic, else 0.

    Exact duplicates and verified near-duplicates are removed, and null labels are ignored. Scores
    are probabilities under equal class priors. Without labels, every text scores 0.5.
    The corpus is scanned once; later passes read a materialized copy of the labelled texts.

    Args:
        discount: Absolute discount subtracted from each count and given to the lower-order model.
        bars: Significance thresholds that an n-gram must meet to keep its per-class counts.
        max_expressions: Maximum number of n-gram terms held on each worker, most frequent first.
            The rest are joined to the texts, so this only affects speed and memory.
        max_calibration_rows: Maximum number of labelled documents sampled to calibrate the scores.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    labelled = get_labelled_texts(docs, labels, label, stored=True)
    deduplicated = deduplicate_examples(labelled)
    examples = get_labelled_texts(labelled, deduplicated, "label")
    model = _estimate_model(examples, discount, bars, max_expressions)
    return _calibrate_model(
        model, get_labelled_texts(labelled, deduplicated, "label", max_calibration_rows)
    )


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    log_ratio = F.max(
        F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    ).alias("gap")
    scored = (
        with_toxicity(sample, model).groupBy("doc_id", "label").agg(log_ratio).toArrow()
    )
    if not len(scored):
        return model
    log_ratios, is_toxic = (
        scored.sort_by("doc_id")[name].to_numpy() for name in ("gap", "label")
    )
    model = replace(model, usual_gap=float(np.median(log_ratios)))
    fitted = Calibration.fit(model.margins(log_ratios), is_toxic)
    prior_log_odds = math.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1))
    return replace(
        model, calibration=replace(fitted, intercept=fitted.intercept - prior_log_odds)
    )


def _scores(
    model: ToxicityModel, threshold: float, text: str, terms_col: str | None
) -> Column:
    limit_arrow_batch_size(SparkSession.active())
    # A DataFrame cannot be serialized to workers, so stored terms are passed in ``terms_col``.
    encoder, model = WorkerSingleton(BigramEncoder), replace(model, stored=None)
    field_names = StructType.fromDDL(SCORES_SCHEMA).names

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch.field("text")):
                class_models = model.classes
                if terms_col:
                    joined_terms = batch.field(terms_col)[rows].flatten()
                    class_models = class_models.with_terms(
                        pa.RecordBatch.from_struct_array(joined_terms)
                    )
                ordinary_ll, toxic_ll = class_models.mean_log_likelihoods(
                    encoder.get().pairs(texts)
                ).T
                scores = model.calibration.probabilities(
                    model.margins(toxic_ll - ordinary_ll)
                )
                fields = [
                    ordinary_ll,
                    toxic_ll,
                    scores,
                    (scores >= threshold).astype(np.int32),
                ]
                yield pa.StructArray.from_arrays(
                    [pa.array(field) for field in fields], field_names
                )
        # Workers are reused across tasks, and the next task may need this memory outside Arrow.
        pa.default_memory_pool().release_unused()

    udf_input = F.struct(
        sanitize_utf8(text).alias("text"), *([terms_col] if terms_col else [])
    )
    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    return F.arrow_udf(score, SCORES_SCHEMA).asNondeterministic()(udf_input)


def _score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a ``SCORES_SCHEMA`` struct column added, and that column's name."""
    scores_col = unique_column_name(docs, "_scores")
    terms_col = None
    if model.stored is not None:
        docs = model.stored.attach(docs, text, scores_col)
        terms_col = scores_col
    return (
        docs.withColumn(scores_col, _scores(model, threshold, text, terms_col)),
        scores_col,
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add both per-word log-likelihoods, a ``score`` from 0 to 1, and ``predicted``.

    ``predicted`` is 1 when ``score >= threshold``. Scoring uses the full text and no other columns.
    A null or empty text is scored on its end marker alone. Duplicate rows are each scored, empty
    input gives empty output, and existing columns with the same names are overwritten.
    """
    scored, scores_col = _score_documents(docs, model, threshold, text)
    return with_struct_fields(scored, F.col(scores_col)).drop(scores_col)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`with_toxicity` classifies as toxic, preserving the input schema."""
    scored, scores_col = _score_documents(docs, model, threshold, text)
    return scored.where(F.col(scores_col)["predicted"] == 0).drop(scores_col)
