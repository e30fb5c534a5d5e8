"""The integer mean through every path: native, Python fold/merge, SQL by name."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowsmith.operators.aggregates import (
    IntegerMean,
    aggregate_column,
    mean_state,
    register_aggregate,
)

CASES = [
    ([3, 4], 3),
    ([-3, -4], -3),
    ([10, None, 20], 15),
    ([None, None], None),
    ([], None),
    ([9007199254740993, None], 9007199254740993),
    ([9223372036854775807, 9223372036854775807], 9223372036854775807),
    ([41, 17, 63, 55, 17, 29], 37),
]


def _paths(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(partitions)
    native = mean_state(df, "v").first()["mean"]
    python = aggregate_column(df, IntegerMean(), "v").first()["result"]
    register_aggregate(spark, "meanOf", IntegerMean())
    df.createOrReplaceTempView("vals")
    sql_rows = spark.sql("SELECT meanOf(v) AS m FROM vals").collect()
    sql = sql_rows[0]["m"] if sql_rows else None
    folded = spark.sql(
        "SELECT meanOf_merge(total, count) AS m FROM meanOf_fold(TABLE(SELECT v FROM vals))"
    ).collect()
    assert not folded or folded[0]["m"] == sql
    return native, python, sql


@pytest.mark.parametrize("values,expected", CASES)
@pytest.mark.parametrize("partitions", [1, 2, 8])
def test_mean_paths_agree(spark, values, expected, partitions):
    assert _paths(spark, values, partitions) == (expected, expected, expected)


def test_state_row_for_empty_input(spark):
    df = spark.createDataFrame([], "v long")
    row = mean_state(df, "v").first()
    assert (int(row["total"]), row["count"], row["mean"]) == (0, 0, None)


def test_grouped_python_aggregate(spark):
    df = spark.createDataFrame([(1, -3), (1, -4), (2, None), (3, 5)], "k long, v long")
    got = {r.k: r.result for r in aggregate_column(df, IntegerMean(), "v", ["k"]).collect()}
    assert got == {1: -3, 2: None, 3: 5}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), max_size=40),
    partitions=st.integers(1, 6),
)
def test_any_partitioning_gives_the_same_mean(spark, values, partitions):
    present = [v for v in values if v is not None]
    expected = None
    if present:
        q = abs(sum(present)) // len(present)
        expected = q if sum(present) >= 0 else -q
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(partitions)
    assert mean_state(df, "v").first()["mean"] == expected
    assert aggregate_column(df, IntegerMean(), "v").first()["result"] == expected


def test_sql_fold_has_no_exchange_before_the_fold(spark):
    register_aggregate(spark, "meanOf", IntegerMean())
    spark.range(1000, numPartitions=4).selectExpr("id AS v").createOrReplaceTempView("vals4")
    q = spark.sql("SELECT meanOf_merge(total, count) AS m FROM meanOf_fold(TABLE(SELECT v FROM vals4))")
    plan = q._jdf.queryExecution().executedPlan().toString()
    fold_at = plan.index("ArrowEvalPythonUDTF")
    assert "Exchange" not in plan[fold_at:]
    assert q.first()["m"] == 499


def test_grouped_fold_emits_early_and_still_merges(spark, monkeypatch):
    import rowsmith.operators.aggregates as aggregates

    monkeypatch.setattr(aggregates, "MAX_FOLD_STATES", 3)
    rows = [(k % 10, v) for k, v in enumerate(range(200))]
    df = spark.createDataFrame(rows, "k long, v long").repartition(2)
    got = {r.k: r.result for r in aggregate_column(df, IntegerMean(), "v", ["k"]).collect()}
    want = {}
    for k in range(10):
        vals = [v for kk, v in rows if kk == k]
        want[k] = sum(vals) // len(vals)
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            # A hot key drawn most of the time, other keys rarely, null keys too.
            st.one_of(st.just("hot"), st.just("hot"), st.just("hot"), st.none(), st.text(max_size=3)),
            st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
        ),
        max_size=80,
    ),
    partitions=st.integers(1, 5),
)
def test_grouped_mean_matches_brute_force(spark, rows, partitions):
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    want = {}
    for k, vals in groups.items():
        present = [v for v in vals if v is not None]
        if not present:
            want[k] = None
        else:
            q = abs(sum(present)) // len(present)
            want[k] = q if sum(present) >= 0 else -q
    df = spark.createDataFrame(rows, "k string, v long").repartition(partitions)
    got = {r.k: r.result for r in aggregate_column(df, IntegerMean(), "v", ["k"]).collect()}
    assert got == want


def test_field_wise_states_merge_natively(spark):
    df = spark.createDataFrame([(k % 7, k) for k in range(300)], "k long, v long").repartition(3)
    out = aggregate_column(df, IntegerMean(), "v", ["k"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "ArrowAggregatePython" not in plan
    got = {r.k: r.result for r in out.collect()}
    assert got == {k: sum(range(k, 300, 7)) // len(range(k, 300, 7)) for k in range(7)}


def test_sql_finish_over_native_merges(spark):
    register_aggregate(spark, "meanOf", IntegerMean())
    spark.range(1000, numPartitions=4).selectExpr("id AS v").createOrReplaceTempView("vals5")
    q = spark.sql(
        "SELECT meanOf_finish(sum(total), sum(count)) AS m "
        "FROM meanOf_fold(TABLE(SELECT v FROM vals5))"
    )
    assert q.first()["m"] == 499


def test_sql_keyed_fold_with_hot_key(spark):
    register_aggregate(spark, "meanBy", IntegerMean(), key_schema="k string")
    rows = [("hot" if i % 3 else f"k{i % 11}", i * 7 - 300) for i in range(2000)] + [(None, 5), ("k1", None)]
    # A local relation already spans several partitions, with no shuffle.
    spark.createDataFrame(rows, "k string, v long").createOrReplaceTempView("keyed")
    q = spark.sql(
        "SELECT k, meanBy_finish(sum(total), sum(count)) AS m "
        "FROM meanBy_fold_by(TABLE(SELECT k, v FROM keyed)) GROUP BY k"
    )
    plan = q._jdf.queryExecution().executedPlan().toString()
    fold_at = plan.index("ArrowEvalPythonUDTF")
    assert "Exchange" not in plan[fold_at:]  # the fold runs before any shuffle
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    want = {}
    for k, vals in groups.items():
        present = [v for v in vals if v is not None]
        q_ = abs(sum(present)) // len(present)
        want[k] = q_ if sum(present) >= 0 else -q_
    assert {r.k: r.m for r in q.collect()} == want
    merged = spark.sql(
        "SELECT k, meanBy_merge(total, count) AS m "
        "FROM meanBy_fold_by(TABLE(SELECT k, v FROM keyed)) GROUP BY k"
    )
    assert {r.k: r.m for r in merged.collect()} == want
