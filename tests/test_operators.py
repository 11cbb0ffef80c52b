"""Operators without a SQL statement: brute-force, law and held-out checks."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowmetrics import jobs
from flowmetrics.functions.columns import REPORT_AS_OF, half_up
from flowmetrics.functions.sequences import ordered_context, time_bucket
from flowmetrics.operators import catalogue as C
from flowmetrics.operators import quality as Q
from flowmetrics.operators import sketches as K
from flowmetrics.plans.tables import upsert
from flowmetrics.sources.tables import MissingColumnError, load_table
from tests.conftest import data_root

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _like(text, pattern):
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, text, re.S) is not None


def test_credential_substring_matches_like_by_brute_force(spark):
    # made-up credential ids: plain, inside a longer id, with LIKE wildcards, with a dash
    creds = ["abc123", "c12", "ab_1", "x%z", "q-r", "zz9"]
    texts = {
        "w1": '[{"credentials": {"a": {"id": "abc123"}}}]',
        "w2": '[{"note": "xyzabc1234 and q-r"}]',
        "w3": '[{"id": "ab91", "k": "xAAz"}]',
        "w4": None,
        "w5": '[{"id": "ZZ9"}]',
    }
    cred = spark.createDataFrame([(c, c, "t", T0, T0) for c in creds], "id string, name string, type string, createdAt timestamp, updatedAt timestamp")
    wf = spark.createDataFrame([(k, k, True, T0, T0, v, None, None) for k, v in texts.items()],
                               "id string, name string, active boolean, createdAt timestamp, updatedAt timestamp, nodes string, connections string, settings string")
    got = {r.name: r.workflows_using for r in C.credential_usage(cred, wf).collect()}
    want = {c: sum(1 for t in texts.values() if t is not None and _like(t, f"%{c}%")) for c in creds}
    assert got == want


def test_exact_credential_use_never_exceeds_substring_use(spark, sf01):
    exact = {r.name + r.type: r.workflows_using for r in jobs.credential_usage_exact(spark, sf01).collect()}
    loose = {r.name + r.type: r.workflows_using for r in jobs.credential_usage(spark, sf01).collect()}
    assert all(exact[k] <= loose[k] for k in exact)


def test_ordered_context_equals_a_plain_window(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice("ab"), T0 + dt.timedelta(seconds=rnd.randrange(0, 40_000)), rnd.randrange(2)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k string, startedAt timestamp, flag int")
    got = ordered_context(df, "k", ["startedAt", "id"], time_bucket("startedAt", 600), previous="startedAt", running="flag")
    w = Window.partitionBy("k").orderBy("startedAt", "id")
    want = df.select("id", F.lag("startedAt").over(w).alias("p"), F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"))
    assert sorted(map(tuple, got.select("id", "prev_startedAt", "cum_flag").collect())) == sorted(map(tuple, want.collect()))


def test_half_up_is_exact(spark):
    cases = [(23, 40), (1, 8), (5, 1000), (-7, 200), (2, 3), (0, 5), (1, 0)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r.v for r in df.select(half_up(F.col("n"), F.col("d"), 2, 100).alias("v")).collect()]
    assert got == [57.5, 12.5, 0.5, -3.5, 66.67, 0.0, None]
    got2 = [r.v for r in df.select(half_up(F.col("n"), F.col("d")).alias("v")).collect()]
    assert got2 == [0.58, 0.13, 0.01, -0.04, 0.67, 0.0, None]


def test_heavy_hitters_and_daily_distinct_workflows(spark, sf01):
    ex = load_table(spark, "execution_entity", root=sf01)
    n = ex.count()
    exact = {r.workflowId: r["count"] for r in ex.where(F.col("workflowId").isNotNull()).groupBy("workflowId").count().collect()}
    got = {r.workflowId: r.est_runs for r in K.heavy_hitter_workflows(ex).collect()}
    assert {w for w, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[w] >= 0.009 * n and exact[w] <= got[w] <= exact[w] + 0.001 * n for w in got)
    true = {r.day: r.n for r in ex.where(F.col("startedAt") >= F.lit("2024-05-02T00:00:00Z").cast("timestamp"))
            .groupBy(F.to_date("startedAt").alias("day")).agg(F.countDistinct("workflowId").alias("n")).collect()}
    for r in K.approx_daily_active_workflows(ex, REPORT_AS_OF).collect():
        t = true[r.day]
        assert abs(r.active_workflows - t) <= (2 if t < 40 else 0.05 * t)


def _held_out_auc(spark, root):
    scored = jobs.run_failure_model(spark, root)
    ex = load_table(spark, "execution_entity", root=root).dropDuplicates(["id"])
    labelled = scored.join(ex.select("id", "finished"), "id").where(F.col("finished").isNotNull())
    labelled = labelled.select((~F.col("finished")).cast("double").alias("label"), F.col("failure_probability").alias("raw"))
    probs = [r.failure_probability for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(labelled)


@pytest.mark.parametrize("extract, least", [("sf0.01", 0.62), ("sf0.1", 0.64)])
def test_failure_model_ranks_held_out_runs(spark, extract, least):
    """The bar rises with the number of scored runs (about 1,100 and 11,400), as chance weighs less."""
    assert _held_out_auc(spark, os.path.join(data_root(), extract)) >= least


def test_clusters_cover_every_workflow(spark, sf001):
    out = jobs.workflow_clusters(spark, sf001)
    wf = load_table(spark, "workflow_entity", root=sf001)
    assert out.count() == wf.count() and out.where(F.col("cluster").isNull()).count() == 0


def test_quarantine_reasons_in_order(spark):
    wf = spark.createDataFrame([("w1", "w", True, T0, T0, None, None, None)],
                               "id string, name string, active boolean, createdAt timestamp, updatedAt timestamp, nodes string, connections string, settings string")
    later = T0 + dt.timedelta(days=3650)
    rows = [
        (1, None, None, "x", T0, T0, None, None),
        (2, "gone", True, "x", T0, T0, None, None),
        (3, "w1", None, "x", later, T0, None, None),
        (4, "w1", True, "x", later, T0, None, None),
        (5, "w1", True, "x", T0, T0 - dt.timedelta(seconds=1), None, None),
        (6, "w1", True, "x", T0, T0, None, None),
        (6, "w1", True, "x", T0, T0, None, None),
    ]
    ex = spark.createDataFrame(rows, "id long, workflowId string, finished boolean, mode string, startedAt timestamp, stoppedAt timestamp, waitTill timestamp, data string")
    got = {r.id: r.reason for r in Q.quarantine_invalid_runs(ex, wf, REPORT_AS_OF).collect()}
    assert got == {1: "missing_workflow", 2: "unknown_workflow", 3: "unknown_status", 4: "future_start", 5: "negative_duration"}
    assert [r.id for r in Q.valid_runs(ex, Q.quarantine_invalid_runs(ex, wf, REPORT_AS_OF)).collect()] == [6]


def test_missing_column_is_an_error(spark, scratch):
    spark.createDataFrame([(1, "w")], "id long, workflowId string").write.parquet(f"{scratch}/runs")
    try:
        load_table(spark, "execution_entity", location=f"{scratch}/runs")
    except MissingColumnError as exc:
        assert "finished" in str(exc)
    else:
        raise AssertionError("a missing column must fail")


def test_upsert_moves_a_changed_key_between_partitions(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "2024-01-01"), (3, "c", "2024-01-02")], "id long, v string, day string")
    upsert(spark, first, path, ["id"], "day")
    upsert(spark, spark.createDataFrame([(2, "B", "2024-01-03")], "id long, v string, day string"), path, ["id"], "day")
    got = sorted((r.id, r.v, str(r.day)) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a", "2024-01-01"), (2, "B", "2024-01-03"), (3, "c", "2024-01-02")]


def test_rollup_rerun_leaves_other_days(spark, sf001):
    first = {(str(r.day), r.workflowId): tuple(r) for r in jobs.daily_workflow_rollup(spark, sf001).collect()}
    again = {(str(r.day), r.workflowId): tuple(r) for r in jobs.daily_workflow_rollup(spark, sf001).collect()}
    assert first == again


def test_name_normal_forms(spark):
    # made-up tag names differing by case, spacing and compatibility forms
    tags = spark.createDataFrame([("t1", "Finance", T0), ("t2", " finance ", T0), ("t3", "ｆｉｎａｎｃｅ", T0), ("t4", "ops", T0)],
                                 "id string, name string, createdAt timestamp")
    got = [(r.normalized_name, r.tag_ids) for r in C.tag_name_conflicts(tags).collect()]
    assert got == [("finance", ["t1", "t2", "t3"])]
