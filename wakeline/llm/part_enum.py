"""Find all word pairs at edit distance one (insertion, deletion or substitution) in Spark SQL.

Each word is a binary vector, with one dimension for the first ``a``, one for the second and so on.
A substitution flips two bits and an insertion flips one. PartEnum (Arasu, Ganti and Kaushik, 2006)
*partitions* the dimensions and *enumerates* the ways to exclude two parts. The remaining parts are
hashed into a *signature*, so vectors within Hamming distance two share at least one. An equi-join
on the signatures generates candidate pairs, which are then verified by edit distance.

Signatures ignore letter order, so anagrams can cause unbounded bucket skew. Oversized buckets are
split without losing matches: the edit is in one half of the word, so the other half is added to the
join key. This repeats until the bucket is small enough, or its words differ at only one position
and are therefore all true matches.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.scaling.skew import Lookup, get_task_count
from wakeline.scaling.workspace import materialize

N_PARTS = 5
MAX_BUCKET = 256


def find_similar_word_pairs(
    words: DataFrame, n_parts: int = N_PARTS, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return each pair at edit distance one once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` has one row per ``word`` with a numeric ``n``, and is scanned several times.
    ``n_parts`` and ``max_bucket`` only affect performance: more parts produce more signatures but
    fewer false-positive candidates.
    """
    if n_parts < 3 or max_bucket < 1:
        raise ValueError(
            "signatures need three parts or more, and buckets room for a word"
        )
    repartitioned = words.repartition(
        get_task_count(words.sparkSession, n_parts**2 * words.count()), "word"
    )
    letters = F.array_join(F.sort_array(F.split("word", "")), "").alias("letters")
    hashes = _part_hashes(F.col("letters"), partition_alphabet(words, n_parts))
    hashed_words = repartitioned.select("word", "n", letters).select(
        "word", "n", hashes.alias("parts")
    )
    entries = _split_crowds(_entries(materialize(hashed_words), n_parts), max_bucket)

    # Matching words share their first or last half, which is much cheaper to check than edit distance.
    half_length = F.shiftright("length", 1)
    half_hashes = F.hash(F.left("word", half_length)), F.hash(
        F.right("word", half_length)
    )
    is_longer = F.length("word") == F.col("length")
    longer_words = entries.where(is_longer).select("key", "word", "n", *half_hashes)
    longer_words = longer_words.toDF("key", "word", "n", "head", "tail")
    other_words = entries.select("key", "word", "n", *half_hashes, ~is_longer)
    other_words = other_words.toDF(
        "key", "other", "other_n", "other_head", "other_tail", "is_shorter"
    )
    return (
        longer_words.join(other_words.hint("merge"), "key")
        .where(
            "(head = other_head OR tail = other_tail) AND (is_shorter OR word < other)"
        )
        .where(F.levenshtein("word", "other", 1) == 1)
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def partition_alphabet(words: DataFrame, n_parts: int) -> list[str]:
    """Partition the letters into parts of roughly equal total frequency.

    All dimensions of a letter stay in the same part. Collects one row per distinct letter to the
    driver, so the row count is bounded by the size of Unicode.
    """
    counts = (
        words.select(F.explode(F.split("word", ""))).groupBy("col").count().collect()
    )
    parts, loads = [""] * n_parts, [0] * n_parts
    for letter, count in sorted(counts, key=lambda row: (-row[1], row[0])):
        least_loaded = loads.index(min(loads))
        parts[least_loaded] += letter
        loads[least_loaded] += count
    return parts


def _part_hashes(sorted_letters: Column, parts: list[str]) -> Column:
    """Hash the projection of a word's vector onto each part."""
    excluded_letters = (
        "".join(other for other in parts if other != part) for part in parts
    )
    return F.array(
        *(
            F.xxhash64(F.translate(sorted_letters, letters, ""))
            for letters in excluded_letters
        )
    )


def _entries(words: DataFrame, n_parts: int) -> DataFrame:
    """Explode each word into one row per signature, for pairs whose longer word has ``length``.

    The edit can be anywhere between the first ``front`` letters and the last ``back`` letters.
    """

    def build_entry(excluded_parts: tuple[int, int], length: Column) -> Column:
        included_hashes = (
            F.col("parts")[part]
            for part in range(n_parts)
            if part not in excluded_parts
        )
        key = F.xxhash64(*map(F.lit, excluded_parts), length, *included_hashes)
        return F.struct(key.alias("key"), length.alias("length"))

    # The shorter word of a pair differs by one bit, so each part only needs to be excluded once.
    pair_starts = (min(part, n_parts - 2) for part in range(0, n_parts, 2))
    as_shorter = [
        build_entry((start, start + 1), F.length("word") + 1) for start in pair_starts
    ]
    as_longer = [
        build_entry(pair, F.length("word")) for pair in combinations(range(n_parts), 2)
    ]
    entries = words.select("word", "n", F.inline(F.array(*as_longer, *as_shorter)))
    return entries.withColumns({"front": F.lit(0), "back": F.lit(0)})


def _split_crowds(entries: DataFrame, max_bucket: int) -> DataFrame:
    front, back = F.col("front"), F.col("back")
    edit_width = F.col("length") - front - back
    first_half = F.struct(
        front, (back + edit_width - F.shiftright(edit_width, 1)).alias("back")
    )
    second_half = F.struct((front + F.shiftright(edit_width, 1)).alias("front"), back)
    refined_key = F.xxhash64(
        "key", front, back, F.left("word", front), F.right("word", back)
    )

    completed = []
    while True:
        bucket_sizes = entries.where(edit_width > 1).groupBy("key").count()
        hot_keys = Lookup.of(
            bucket_sizes.where(F.col("count") > max_bucket).select("key"), ["key"]
        )
        if not hot_keys.n_rows:
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(hot_keys.join(entries, "left_anti"))
        skewed = hot_keys.join(entries, "left_semi")
        bisected = skewed.select(
            "word", "n", "key", "length", F.inline(F.array(first_half, second_half))
        )
        entries = materialize(bisected.withColumn("key", refined_key))
