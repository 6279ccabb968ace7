"""Tests for spelling variants against an all-pairs reference, using synthetic words and typos."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    make_edge_case_documents,
    get_physical_plan,
)
from tests.support import frame
from wakeline.llm import part_enum
from wakeline.llm.spelling import VariantRules, find_spelling_variants, explode_words


def is_within_one_edit(first, second):
    short, long = sorted((first, second), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    if len(long) - len(short) > 1:
        return False
    first_mismatch = next(
        (i for i, pair in enumerate(zip(short, long)) if len(set(pair)) > 1), None
    )
    return (
        first_mismatch is None or short[first_mismatch:] == long[first_mismatch + 1 :]
    )


def reference_words(text):
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]+", lambda match: match[0].lower(), word) for word in words]


def near_among(word, words):
    return [other for other in words if is_within_one_edit(other, word)]


def reference_variants(occurrences, find_neighbours=near_among):
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 6 and n >= 5
    }
    neighbours = {word: find_neighbours(word, counts) for word in counts}
    preferred_forms = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates, key=lambda other: (-counts[other], other), default=word
        )
        preferred_forms[word] = (
            most_frequent if counts[most_frequent] >= 5 * counts[word] else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return normalize_rows(
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in preferred_forms.items()
    )


def make_vocabulary_df(spark, words):
    return frame(spark, [(word, len(word)) for word in words], "word string, n bigint")


@pytest.mark.parametrize(("n_parts", "max_bucket"), [(5, 1000), (3, 4), (6, 1)])
def test_signature_join_matches_brute_force_pairs(spark, n_parts, max_bucket):
    rng = random.Random(n_parts)
    words = {
        "".join(rng.choices("aaabbé港🚢]\\", k=rng.randint(1, 7))) for _ in range(700)
    }
    words |= {"ab" * 20, "ab" * 19 + "b", "ab" * 10 + "c" + "ab" * 10, "ba" * 20}
    pairs_df = part_enum.find_similar_word_pairs(
        make_vocabulary_df(spark, words), n_parts, max_bucket
    )
    assert not re.search(
        "NestedLoop|Cartesian|Python|Arrow", get_physical_plan(pairs_df)
    )
    pairs = pairs_df.collect()
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_within_one_edit(*pair)
    ]
    assert sorted(tuple(sorted((row.word, row.other))) for row in pairs) == expected
    assert all((row.n, row.other_n) == (len(row.word), len(row.other)) for row in pairs)


def test_oversized_anagram_bucket_is_split_without_losing_pairs(spark, monkeypatch):
    split_results = []
    original_split = part_enum._split_crowds
    monkeypatch.setattr(
        part_enum,
        "_split_crowds",
        lambda *args: split_results.append(original_split(*args)) or split_results[0],
    )
    anagrams = list(map("".join, permutations("harbous")))
    pairs_df = part_enum.find_similar_word_pairs(
        make_vocabulary_df(spark, [*anagrams, "harbou"]), max_bucket=20
    )
    assert {row.word for row in pairs_df.collect()} == {
        w for w in anagrams if is_within_one_edit(w, "harbou")
    }
    assert split_results[0].groupBy("key").count().agg(F.max("count")).first()[0] <= 20


def test_resolves_dominant_forms_and_roots_with_code_point_tiebreak(spark):
    counts = {"harbour": 3125, "harbor": 625, "harbar": 125, "herbar": 25, "herbär": 5}
    counts |= {
        "anchor": 30,
        "anchér": 30,
        "anchur": 6,
        "anchir": 7,
        "ancho": 99,
        "anchar": 4,
    }
    rows = [(1, f"{word.capitalize()}, " * n) for word, n in counts.items()] + [
        (2, "ÉCLUSE1" * 5)
    ]
    assert normalize_rows(
        find_spelling_variants(documents(spark, rows)).collect()
    ) == normalize_rows(
        [
            ("harbour", None, "harbour", 3125, 1, None),
            ("harbor", "harbour", "harbour", 625, 2, 3125),
            ("harbar", "harbor", "harbour", 125, 2, 625),
            ("herbar", "harbar", "harbour", 25, 2, 125),
            ("herbär", "herbar", "harbour", 5, 1, 25),
            ("anchor", None, "anchor", 30, 3, None),
            ("anchér", None, "anchér", 30, 3, None),
            ("anchur", "anchor", "anchor", 6, 3, 30),
            ("anchir", None, "anchir", 7, 3, None),
            ("Écluse", None, "Écluse", 5, 0, None),
        ]
    )


def test_handles_edge_case_rows_long_words_and_column_name_collisions(spark):
    rows = [*EDGE_CASE_ROWS, (20, f"{'ab' * 20_000} {'ab' * 20_000}c " * 5)]
    docs = make_edge_case_documents(spark, rows).withColumns(
        {"word": F.lit(1), "n": F.lit("mine")}
    )
    expected = reference_variants(
        word for _, text in rows for word in reference_words(text)
    )
    assert normalize_rows(find_spelling_variants(docs).collect()) == expected
    assert set(explode_words(docs).columns) == set(docs.columns) - {"text"}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "too few letters")]])
def test_input_without_eligible_words_returns_no_rows(spark, rows):
    assert find_spelling_variants(documents(spark, rows)).collect() == []


def test_rejects_dominance_ratio_that_allows_cycles():
    with pytest.raises(ValueError):
        VariantRules(dominance=1)
