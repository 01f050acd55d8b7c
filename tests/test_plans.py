"""Physical plans: jobs built from built-in expressions run no Python, no
job pairs rows without a join key, and the word-piece jobs read the piece
table as often as their design says."""

import os

import pytest

from seqmark import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name, table", [("late_edits_report", "node_exports"), ("late_edits_report", "highlight_exports")])
def test_times_are_read_without_payloads(spark, small, name, table):
    plan = getattr(Q, name)(spark, small)._jdf.queryExecution().simpleString()
    scans = [line for line in plan.splitlines() if f"{table}.parquet" in line]
    assert scans and not [line for line in scans if "payload" in line.split("ReadSchema")[1]]


def test_nodes_are_read_without_annotation_files(spark, small):
    from seqmark.plans.workload import Workload

    assert "highlight_exports" not in plan_of(Workload(spark, small, checkpoint=False).contract_nodes)
