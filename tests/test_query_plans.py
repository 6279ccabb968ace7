"""Tests for the physical plan properties that determine how cleaning scales."""

import re

import pytest

from tests.support import assert_same_table, executed_plans, reports, run_sql
from wakeline.operators.dedup import deduplicate_reports
from wakeline.plans import cleaning, cleaning_sql, inputs, stages, traffic
from wakeline.scaling import skew
from wakeline.scaling.skew import MAX_GROUP_ROWS
from wakeline.session import session_settings


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(autouse=True)
def several_tasks(monkeypatch):
    monkeypatch.setattr(skew, "SMALLEST_TASK_ROWS", 1000)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def find_python_operators(plan):
    return re.findall(r"\w*(?:Python|Arrow|Pandas)\w* .*", plan)


def test_steps_and_legs_use_one_shuffle_and_no_python_operators(
    spark, data_dir, plan_of
):
    plan = plan_of(stages.point_speed_by_leg(spark, data_dir))
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_cleaning_reads_five_columns_with_one_shuffle_and_one_python_operator(
    spark, data_dir, plan_of
):
    plan = plan_of(inputs.cleaned(spark, data_dir).rows())
    assert (count_shuffles(plan), len(find_python_operators(plan))) == (1, 1)
    assert (
        "struct<report_id:bigint,shipid:bigint,t:bigint,lon:double,lat:double>" in plan
    )
    assert "IsNotNull(shipid), IsNotNull(t)" in plan


@pytest.mark.parametrize("job", [traffic.port_calls, traffic.zone_visits])
def test_spatial_lookup_adds_no_shuffle(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert count_shuffles(plan) == 2
    assert not re.search("NestedLoop|Cartesian", plan)


def test_skewed_tracks_are_partially_deduplicated_before_shuffle(
    spark, data_dir, plan_of
):
    with session_settings(spark, {MAX_GROUP_ROWS: "100"}):
        plan = plan_of(deduplicate_reports(inputs.tracks(spark, data_dir)).heavy)
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def get_shuffle_partitionings(column, plans):
    """Return the partitioning of each shuffle whose input includes ``column``."""
    partitionings = []
    for plan in plans:
        for node in re.findall(r" Exchange (\(\d+\))", plan):
            columns, arguments = plan.split(f"{node} Exchange\n")[1].split("\n", 1)
            if re.search(rf"\b{column}#", columns):
                partitionings.append(re.search(r"Arguments: (\w+\(?\w+)", arguments)[1])
    return partitionings


CLEANING_JOBS = [
    cleaning.clean_tracks,
    cleaning.repair_tracks,
    cleaning.mask_rejected_coords,
]


@pytest.mark.parametrize("run", CLEANING_JOBS)
@pytest.mark.parametrize(
    "max_broadcast", [skew.MAX_BROADCAST_ROWS, 0], ids=["few", "many legs"]
)
def test_job_shuffles_reports_once_by_vessel_and_once_for_output(
    spark, data_dir, monkeypatch, run, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), executed_plans(
        spark, "formatted"
    ) as plans:
        result = run(spark, data_dir).toArrow()
    for column in ("destination", "lon"):
        assert get_shuffle_partitionings(column, plans) == [
            "hashpartitioning(id",
            "rangepartitioning(t",
        ]
    assert_same_table(
        result, run_sql(getattr(cleaning_sql, run.__name__.upper()), data_dir)
    )
    assert not spark.catalog.listTables()


def test_repair_range_partitions_skewed_vessels_once_without_regrouping(
    spark, data_dir
):
    with session_settings(spark, {MAX_GROUP_ROWS: "100"}):
        with executed_plans(spark, "formatted") as plans:
            cleaning.repair_tracks(spark, data_dir).collect()
    expected = ["rangepartitioning(id", "hashpartitioning(id", "rangepartitioning(t"]
    assert get_shuffle_partitionings("destination", plans) == expected


@pytest.mark.parametrize("max_group_rows", ["50000", "100"])
@pytest.mark.parametrize("run", CLEANING_JOBS[:2])
def test_passthrough_columns_are_not_sent_to_python(
    spark, data_dir, run, max_group_rows
):
    with session_settings(spark, {MAX_GROUP_ROWS: max_group_rows}), executed_plans(
        spark
    ) as plans:
        run(spark, data_dir)
    operators = find_python_operators("".join(plans))
    assert operators
    assert not re.search(
        "destination|received_at|sog|cog|station_id|nav_status", "".join(operators)
    )


def test_rejected_rows_uses_one_shuffle(spark, data_dir, plan_of):
    assert count_shuffles(plan_of(cleaning.rejected_rows(spark, data_dir))) == 1


def test_sort_task_count_scales_with_row_count(spark, data_dir, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "SORTED_TASK_ROWS", 150)
    with executed_plans(spark, "formatted") as plans:
        result = cleaning.clean_tracks(spark, data_dir).toArrow()
    assert get_shuffle_partitionings("destination", plans) == [
        "hashpartitioning(id",
        "rangepartitioning(t",
    ]
    n_tasks = re.findall(
        r"Exchange\n.*destination#.*\nArguments: .*, (\d+)\), ", "".join(plans)
    )
    assert min(map(int, n_tasks)) >= len(result) / 150
    assert_same_table(result, run_sql(cleaning_sql.CLEAN_TRACKS, data_dir))


def test_skewed_rows_are_not_materialized_when_a_large_share_of_input(spark, data_dir):
    with session_settings(spark, {MAX_GROUP_ROWS: "20"}):
        tracks = inputs.tracks(spark, data_dir)
        assert tracks.heavy is not None
        assert tracks.with_heavy_stored() is tracks
