"""Test scheduling, cycles, connected components and reachability within and across blocks."""

from collections import Counter
from random import Random
from unittest import mock

import pytest

from slipgauge.graph import paths
from slipgauge.graph.blocks import EDGES_PER_BLOCK_KEY, in_blocks
from slipgauge.jobs import JOBS
from slipgauge.plans import dependencies
from slipgauge.schemas import DEPENDENCIES, TASKS
from tests.brute_force import critical_path
from tests.support import (
    assert_matches_sql_definition,
    assert_rows,
    read_rows,
    make_records,
    write_folder,
)

SQL_DEFINED_OUTPUTS = [
    "blocked_downstream_tasks",
    "blocker_impact",
    "dependency_cycles",
    "dependency_networks",
]
# The long chain spans two blocks and may cross between them twice per layout level.
PASSES_PER_SWEEP = 8
DEPENDENCY_COLUMNS = "predecessor_task_id successor_task_id lag_days"


def plan(folder, edges, blocked):
    """Write a single-project dataset from the dependency edges, with each task lasting two days."""
    task_ids = sorted({task for edge in edges for task in edge})
    return write_folder(
        folder,
        tasks=make_records(
            "task_id project_id planned_duration_days", *((n, 1, 2) for n in task_ids)
        ),
        task_dependencies=make_records(
            DEPENDENCY_COLUMNS, *((src, dst, (src + dst) % 7 - 3) for src, dst in edges)
        ),
        task_progress_updates=make_records(
            "update_id task_id status_flag",
            *((task, task, "Blocked") for task in blocked),
        ),
    )


def assert_schedule(spark, data_dir):
    expected = critical_path(
        read_rows(data_dir, TASKS), read_rows(data_dir, DEPENDENCIES)
    )
    assert_rows(dependencies.critical_path_schedule(spark, data_dir), expected)


@pytest.fixture(scope="module")
def tangle_dir(tmp_path_factory):
    """Write a graph with fan-in and fan-out hubs, two chained cycles, a tail and random IDs."""
    ids = Random(3).sample(range(-500, 500), 140)
    edges = [(0, n) for n in range(1, 60)] + [(n, 60) for n in range(1, 60)]
    edges += [(n, 0) for n in range(100, 140)] + [(n, n + 1) for n in range(60, 75)]
    edges += [(66, 63), (72, 68), (70, 69)]
    edges += [(a, b) for a in range(80, 89) for b in range(80, 89) if (a + 2 * b) % 5]
    blocked = [ids[n] for n in (5, 64, 75, 81, *range(100, 140))]
    return plan(
        tmp_path_factory.mktemp("tangle"), [(ids[a], ids[b]) for a, b in edges], blocked
    )


def test_schedule_matches_reference_critical_path(spark, data_dir):
    assert_schedule(spark, data_dir)


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("folder", ["messy_dir", "tangle_dir"])
def test_schedule_across_blocks(spark, request, folder):
    assert_schedule(spark, request.getfixturevalue(folder))


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("name", SQL_DEFINED_OUTPUTS)
def test_hubs_and_cycles_across_blocks(spark, tangle_dir, name):
    assert_matches_sql_definition(JOBS[name](spark, tangle_dir), tangle_dir, name)


def test_flag_audit_compares_flags_with_critical_path(spark, data_dir):
    schedule = critical_path(
        read_rows(data_dir, TASKS), read_rows(data_dir, DEPENDENCIES)
    )
    counts = Counter(
        (project, flag == "Y", on_path) for _, project, flag, *_, on_path in schedule
    )
    expected = [
        (
            project,
            counts[project, True, True],
            counts[project, True, False],
            counts[project, False, True],
            counts[project, True, None] + counts[project, False, None],
        )
        for project in {row[1] for row in schedule}
    ]
    assert_rows(dependencies.critical_flag_audit(spark, data_dir), expected)


def test_schedule_matches_hand_computed_values(spark, tmp_path):
    durations = {1: 5, 2: 10, 3: 2, 4: None, 5: 1, 6: 1, 7: 99}
    data_dir = write_folder(
        tmp_path,
        tasks=make_records(
            "task_id planned_duration_days project_id",
            *((*task, 1) for task in durations.items()),
        ),
        task_dependencies=make_records(
            DEPENDENCY_COLUMNS,
            *[(1, 2, 0), (1, 2, 1), (1, 3, -9), (2, 4, None), (3, 4, 0), (4, 4, 3)],
            *[(3, 5, 50), (5, 6, 0), (6, 5, 0), (6, 7, 0)],
        ),
    )
    assert_rows(
        dependencies.critical_path_schedule(spark, data_dir).drop(
            "project_id", "critical_flag"
        ),
        [
            (1, 0, 5, 0, True),
            (2, 6, 16, 0, True),
            (3, 0, 2, 14, False),
            (4, 16, 16, 0, True),
            *((task, None, None, None, None) for task in (5, 6, 7)),
        ],
    )


def run_with_pass_limit(spark, job, data_dir, sweeps, *aggregates):
    with mock.patch.object(paths, "visit", wraps=paths.visit) as visit_spy:
        summary = tuple(job(spark, data_dir).selectExpr(*aggregates).first())
    assert visit_spy.call_count <= sweeps * PASSES_PER_SWEEP
    return summary


@pytest.fixture(scope="module")
def long_chain():
    """Return shuffled task IDs for a chain too long to fit in one block."""
    return Random(1).sample(range(150_000), 150_000)


@pytest.mark.parametrize(
    "job, sweeps, aggregate, expected",
    [
        (dependencies.blocked_downstream_tasks, 1, "max(hops)", 149_999),
        (dependencies.blocker_impact, 1, "sum(downstream_tasks)", 149_999),
        (dependencies.critical_path_schedule, 2, "count(total_float)", 150_000),
        (dependencies.critical_flag_audit, 2, "sum(unscheduled_tasks)", 0),
        (dependencies.dependency_cycles, 2, "count(*)", 0),
        (dependencies.dependency_networks, 0, "min(network_tasks)", 150_000),
    ],
)
def test_long_shuffled_chain_stays_within_pass_limit(
    spark, tmp_path, long_chain, job, sweeps, aggregate, expected
):
    data_dir = plan(
        tmp_path, list(zip(long_chain, long_chain[1:])), blocked=long_chain[:1]
    )
    assert run_with_pass_limit(spark, job, data_dir, sweeps, aggregate) == (expected,)


def test_long_shuffled_cycle_with_shortcuts_stays_within_pass_limit(
    spark, tmp_path, long_chain
):
    cycle = long_chain[10:]
    edges = [
        *zip(long_chain, long_chain[1:]),
        *zip(cycle[::3], cycle[2::3]),
        (cycle[-1], cycle[0]),
    ]
    job = dependencies.dependency_cycles
    data_dir = plan(tmp_path, edges, [])
    actual = run_with_pass_limit(spark, job, data_dir, 2, "count(*)", "max(cycle_id)")
    assert actual == (len(cycle), min(cycle))


@pytest.mark.usefixtures("split_everything")
def test_shuffled_chain_is_one_connected_component(spark, tmp_path):
    ids = Random(5).sample(range(3000), 3000)
    networks_df = dependencies.dependency_networks(
        spark, plan(tmp_path, list(zip(ids, ids[1:])), [])
    )
    assert_rows(networks_df, [(task, 0, 3000, 1) for task in ids])


@pytest.mark.usefixtures("split_everything")
def test_many_passes_do_not_stall_query_planning(spark, tmp_path):
    spark.conf.set(EDGES_PER_BLOCK_KEY, "1")
    data_dir = plan(tmp_path, [(n, n + 1) for n in range(26)], blocked=[0])
    assert_rows(dependencies.blocker_impact(spark, data_dir), [(0, 1, 26, 0, 26)])


@pytest.mark.usefixtures("split_everything")
def test_high_degree_node_does_not_create_oversized_block(spark):
    edges_df = spark.range(1000).selectExpr("id AS src", "0L AS dst", "1L AS region")
    with in_blocks(edges_df) as blocks_df:
        sizes = [row["count"] for row in blocks_df.groupBy("block").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) == int(spark.conf.get(EDGES_PER_BLOCK_KEY))
