"""Test skew-resistant windows, joins and quantiles against reference implementations."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_table, frame, values
from wakeline.scaling import skew
from wakeline.scaling.ordered import OrderedGroups, with_offsets
from wakeline.scaling.quantiles import exact_quantiles
from wakeline.scaling.workspace import CHECKPOINT_DIR, materialize, new_folder
from wakeline.session import session_settings


def reference_window(*partition_cols):
    return Window.partitionBy("key", *partition_cols).orderBy("t", "n")


@pytest.fixture
def skewed(spark):
    """Yield two hot keys (one dominated by a single timestamp) and small keys, with many nulls."""
    rng = random.Random(1)
    key_times = (
        [("hot", 5)] * 30
        + [("hot", t) for t in range(20)]
        + [("warm", t) for t in range(15)]
    )
    key_times += [("a", 1), ("b", 1), ("b", 2)]
    rows = [
        (key, t, n, t // 7, rng.choice([None, None, rng.randrange(100)]))
        for n, (key, t) in enumerate(key_times)
    ]
    with session_settings(spark, {skew.MAX_GROUP_ROWS: "4"}):
        yield frame(
            spark, rows, "key string, t bigint, n bigint, stretch bigint, v bigint"
        )


def make_ordered_groups(df):
    return OrderedGroups.of(df, ["key"], ["t", "n"])


def test_hot_keys_and_timestamps_are_split_across_partitions(skewed):
    hot_df = make_ordered_groups(skewed).with_previous("v").heavy
    partition_sizes = values(hot_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 65
    assert max(partition_sizes) <= 8


def test_lag_lead_and_fill_span_slice_boundaries(skewed):
    v = F.col("v")
    actual = (
        make_ordered_groups(skewed)
        .with_previous("v")
        .with_next("v")
        .with_last_known(a=v)
        .with_next_known(b=v)
    )
    expected = skewed.withColumns(
        {
            "prev_v": F.lag(v).over(reference_window()),
            "next_v": F.lead(v).over(reference_window()),
            "a": F.last(v, True).over(
                reference_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
            "b": F.first(v, True).over(
                reference_window().rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_table(actual.rows().toArrow(), expected.toArrow())


def test_running_sums_and_totals_span_slice_boundaries(skewed):
    v = F.col("v")
    actual = (
        make_ordered_groups(skewed)
        .with_running_sums(a=v)
        .with_running_sums(["stretch"], b=v)
    )
    expected = skewed.withColumns(
        {
            "a": F.sum(F.coalesce(v, F.lit(0))).over(reference_window()),
            "b": F.sum(F.coalesce(v, F.lit(0))).over(reference_window("stretch")),
            "c": F.count(v).over(Window.partitionBy("key", "stretch")),
        }
    )
    assert_same_table(
        actual.with_totals(["stretch"], c=F.count(v)).rows().toArrow(),
        expected.toArrow(),
    )


def test_computes_group_and_subgroup_running_sums_in_one_call(skewed):
    n = F.col("n")
    skewed = skewed.withColumn("stretch", -F.floor(F.col("t") / 2))
    actual = make_ordered_groups(skewed).with_running_sums(
        ["stretch"], overall=["a"], a=n, b=n
    )
    sums = {
        "a": F.sum(n).over(reference_window()),
        "b": F.sum(n).over(reference_window("stretch")),
    }
    assert_same_table(actual.rows().toArrow(), skewed.withColumns(sums).toArrow())


def test_window_frames_span_slices_emptied_by_filter(skewed):
    def build_window_columns(window):
        return {"a": F.sum("n").over(window.rowsBetween(-5, 4))}

    filtered_groups = (
        make_ordered_groups(skewed)
        .with_previous("v")
        .drop("prev_v")
        .where("v IS NOT NULL")
    )
    actual = filtered_groups.with_neighbours(
        build_window_columns, before=5, after=4, within=["stretch"]
    )
    expected = skewed.where("v IS NOT NULL").withColumns(
        build_window_columns(reference_window("stretch"))
    )
    assert_same_table(actual.rows().toArrow(), expected.toArrow())


@pytest.mark.parametrize(("allowance", "n_light"), [(1, 0), (40, 18)])
def test_hot_keys_over_list_limit_are_split_unless_within_load_allowance(
    skewed, monkeypatch, allowance, n_light
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(skew, "EVEN_LOAD_ALLOWANCE", allowance)
    actual = make_ordered_groups(skewed).with_previous("v")
    expected = skewed.withColumn("prev_v", F.lag("v").over(reference_window()))
    assert actual.light.count() == n_light
    assert_same_table(actual.rows().toArrow(), expected.toArrow())


def test_offsets_assign_global_row_numbers(skewed):
    numbered_rows = values(
        with_offsets(skewed, ["t", "n"], place=F.lit(1)), "t", "n", "place"
    )
    assert [offset for _, _, offset in numbered_rows] == list(range(68))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_standard_join(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    lookup_df = frame(
        spark, [("hot", 1), ("b", 2), ("unused", 3), (None, 4)], "key string, w int"
    )
    lookup = skew.Lookup.of(lookup_df, ["key"])
    assert not lookup.is_small
    assert_same_table(
        lookup.join(skewed, how).toArrow(), skewed.join(lookup_df, "key", how).toArrow()
    )


def test_lookup_respects_broadcast_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    assert skew.Lookup.of(
        frame(spark, [(1, "short")], "key int, text string"), ["key"]
    ).is_small
    assert not skew.Lookup.of(
        frame(spark, [(1, "long" * 50)], "key int, text string"), ["key"]
    ).is_small


@pytest.mark.parametrize("limit", ["1000", "3"])
def test_quantiles_are_exact(spark, limit):
    rng = np.random.default_rng(2)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [7.0],
        "equal": [5.0] * 9,
        "tail": [0.0] * 40 + rng.pareto(0.3, 60).tolist(),
        "narrow": [0.0, *(1.7e9 + rng.integers(0, 20, 30)).tolist()],
        "extreme": [-1.7e308, -1.0, 0.0, 1e-300, 1.0, 2.0, 1.7e308],
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ]
    df = frame(spark, rows + [("empty", None)] * 5, "key string, v double")
    probabilities = {"q1": 0.25, "median": 0.5, "top": 1.0}
    with session_settings(spark, {skew.MAX_GROUP_ROWS: limit}):
        quantiles_df = exact_quantiles(
            df, ["key"], "v", probabilities, F.count("v").alias("n")
        )
        actual = {
            key: stats
            for key, *stats in values(quantiles_df, "key", "n", *probabilities)
        }
    assert actual.pop("empty") == [0, None, None, None]
    assert actual == {
        key: pytest.approx(
            [len(samples), *np.quantile(samples, list(probabilities.values()))],
            rel=1e-12,
        )
        for key, samples in groups.items()
    }


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folders_are_unique_under_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR: "hdfs://cluster/shared/"})
    first = new_folder(session, "trial")
    second = new_folder(session, "trial")
    assert first.startswith("hdfs://cluster/shared/trial-")
    assert first != second


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        new_folder(mock_cluster_session({}), "trial")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_over_list_limit(spark, skewed, monkeypatch, how):
    for name in ("MAX_BROADCAST_ROWS", "MAX_LISTED_KEYS", "EVEN_LOAD_ALLOWANCE"):
        monkeypatch.setattr(skew, name, 1)
    lookup_df = frame(
        spark, [("warm", 1), ("b", 2), ("unused", 3), (None, 4)], "key string, w int"
    )
    joined_df = skew.join_lookup(skewed, lookup_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().toString()
    assert_same_table(joined_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow())


def test_salting_avoids_column_name_collisions(spark, skewed, monkeypatch):
    for name in ("MAX_BROADCAST_ROWS", "MAX_LISTED_KEYS", "EVEN_LOAD_ALLOWANCE"):
        monkeypatch.setattr(skew, name, 1)
    df = skewed.withColumns({"_salt": F.lit("mine"), "_key": F.lit(7)})
    lookup_df = frame(spark, [("warm", 1), ("b", 2)], "key string, _parts int")
    joined_df = skew.join_lookup(df, lookup_df, ["key"])
    assert "_salt_" in joined_df._jdf.queryExecution().toString()
    assert_same_table(joined_df.toArrow(), df.join(lookup_df, "key", "left").toArrow())


def test_size_estimates_stay_bounded_in_iterative_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(10):
        df = materialize(df.join(df.toDF("id"), "id"))
    assert values(df, "id") == [0, 1, 2]
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 256
