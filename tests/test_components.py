"""Connected components against a search of one node after the other, and the work they take."""

import random

import pytest

from tidemark.operators.components import components


def reached(edges):
    """Each node's smallest reachable node, by merging labels edge by edge."""
    label = {node: node for edge in edges for node in edge}
    for a, b in edges:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        if old != new:
            label = {node: new if x == old else x for node, x in label.items()}
    return label


def graphs():
    rng = random.Random(5)
    order = rng.sample(range(300), 300)
    return {
        "no edges": [],
        "loops": [(1, 1), (2, 2), (2, 1), (5, 5)],
        "chain": [(k, k + 1) for k in range(300)],
        "chain in random order": list(zip(order, order[1:])),
        "one large node": [(900, k) for k in range(300)],
        "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)],
    }


@pytest.mark.parametrize("name", graphs())
def test_components_equal_a_plain_search(spark, name):
    edges = graphs()[name]
    found = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == reached(edges)


def test_small_groups_take_few_tasks(spark):
    # with many partitions and few edges, the number of tasks decides how long the search takes
    edges = spark.createDataFrame([(10 * k + i, 10 * k + j) for k in range(50) for i, j in ((1, 2), (2, 3), (1, 4), (5, 4))], "a bigint, b bigint")
    context = spark.sparkContext
    context.setJobGroup("small groups", "components of small groups")
    try:
        assert components(edges).where("node != component").count() == 200
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("small groups") for stage in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert tasks <= 30
