"""Map rare spelling variants in a corpus to frequent words within edit distance 1.

Word counts are aggregated map-side, so only the vocabulary is shuffled, regardless of skew.
:mod:`wakeline.llm.part_enum` finds the similar word pairs in the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import sanitize_utf8
from wakeline.llm.part_enum import find_similar_word_pairs
from wakeline.scaling.skew import join_lookup
from wakeline.scaling.workspace import materialize, materialize_with_counts


@dataclass(frozen=True)
class VariantRules:
    """Rules for extracting words and classifying them as spelling variants.

    Attributes:
        letters: Regular expression matching one letter. A word is a maximal run of letters.
        min_length: Minimum word length. Shorter words produce too many false matches.
        min_count: Minimum number of occurrences. Rarer words are ignored.
        dominance: Minimum frequency ratio of a canonical form to its variant.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "words need a letter, and forms must be more frequent than variants"
            )


def explode_words(
    docs: DataFrame, rules: VariantRules = VariantRules(), text: str = "text"
) -> DataFrame:
    """Explode each full text into one row per ``word`` of at least ``rules.min_length`` letters.

    A-Z is lowercased. ``word`` replaces the text column and any existing column of the same name.
    Null and empty texts produce no rows, duplicate rows are each exploded, and empty input yields
    empty output.
    """
    word_pattern = F.lit(f"{rules.letters}{{{rules.min_length},}}+")
    word = F.col("word")
    matches = F.regexp_extract_all(sanitize_utf8(text), word_pattern, 0)
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    is_ascii = F.octet_length(word) == F.length(word)
    lowercased = F.when(is_ascii, F.lower(word)).otherwise(translated)
    words = docs.withColumn("word", F.explode(matches)).withColumn("word", lowercased)
    return words if text == "word" else words.drop(text)


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return one row per distinct ``word`` that satisfies the rules, with its variant group.

    * ``n`` is its occurrence count, and ``n_near`` is the number of words at edit distance 1.
    * ``form`` is the most frequent of those words, with ties broken by code point order, and
      ``form_n`` is its count. Both are null unless it meets the ``dominance`` ratio.
    * ``root`` is the end of the chain of ``form`` links, or the word itself if it has no form.

    Null words and all other columns are ignored, and each row counts as one occurrence. There is
    no maximum word length. Empty input yields empty output.
    """
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    is_eligible = (F.length("word") >= rules.min_length) & (
        F.col("n") >= rules.min_count
    )
    vocab = materialize(counts.where(is_eligible))

    cols = ("word", "n", "other", "other_n")
    swapped = (F.col(old).alias(new) for old, new in zip(cols[2:] + cols[:2], cols))
    edges = find_similar_word_pairs(vocab).select(
        F.inline(F.array(F.struct(*cols), F.struct(*swapped)))
    )
    is_dominant = F.col("other_n") >= rules.dominance * F.col("n")
    best_form = F.min(
        F.when(is_dominant, F.struct((-F.col("other_n")).alias("rank"), "other"))
    )
    forms = materialize(
        edges.unionByName(vocab, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("other").alias("n_near"), best_form.alias("best"))
        .withColumns({"form": F.col("best.other"), "form_n": -F.col("best.rank")})
        .drop("best")
    )
    grouped = forms.join(_resolve_roots(forms), "word", "left")
    root = F.coalesce("root", "word").alias("root")
    return grouped.select("word", "form", root, "n", "n_near", "form_n")


def find_spelling_variants(
    docs: DataFrame, rules: VariantRules = VariantRules(), text: str = "text"
) -> DataFrame:
    """Find a corpus's spelling variants using :func:`explode_words` and :func:`group_variants`."""
    return group_variants(explode_words(docs, rules, text), rules)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Word counts grow geometrically along a chain, so even a huge corpus needs only a few iterations.
    """
    roots = forms.select("word", F.col("form").alias("root")).dropna()
    n_updated = None
    while n_updated != 0:
        joined = join_lookup(roots, roots.toDF("root", "further"), ["root"])
        joined, (n_updated,) = materialize_with_counts(joined, F.count("further"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
    return roots
