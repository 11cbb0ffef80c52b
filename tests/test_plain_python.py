"""Reports compared with plain Python over whole tables, the odd ones among them, and made-up odd payloads."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from flowmetrics import jobs
from flowmetrics.operators.impact import unhandled_failures
from flowmetrics.schemas import TABLES
from tests.compare import normalised

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 6, 1, tzinfo=UTC)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf01, odd):
    return odd if request.param == "odd" else sf01


def rows(root, table):
    found = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    for r in found:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                r[k] = v.replace(tzinfo=UTC)
    return found


def distinct_runs(root):
    return list({r["id"]: r for r in rows(root, "execution_entity")}.values())


def same(df, expected):
    assert normalised(tuple(r) for r in df.collect()) == normalised(expected)


def rate(part, whole):
    return int((20000 * part + whole) // (2 * whole)) / 100 if whole else None


def test_peak_concurrency(spark, root):
    runs = [(r["startedAt"], r["stoppedAt"]) for r in distinct_runs(root)]
    runs = [(a, b) for a, b in runs if a and b and a < b]
    by_day = defaultdict(list)
    for a, b in runs:
        day = a.date()
        while dt.datetime.combine(day, dt.time(), UTC) < b:
            by_day[day].append((a, b))
            day += dt.timedelta(days=1)
    expected = []
    for day, held in by_day.items():
        midnight = dt.datetime.combine(day, dt.time(), UTC)
        places = {max(a, midnight) for a, _ in held}
        counts = {p: sum(a <= p < b for a, b in held) for p in places}
        peak = max(counts.values())
        expected.append((day, len(held), peak, min(p for p, n in counts.items() if n == peak)))
    same(jobs.peak_concurrency(spark, root), expected)


def recent_payloads(root):
    for r in distinct_runs(root):
        if r["startedAt"] and r["startedAt"] >= AS_OF - dt.timedelta(days=30) and r["workflowId"] is not None:
            yield r["id"], r["workflowId"], r["startedAt"], r["data"]


def executions(data):
    """Node name and each execution, by walking the payload."""
    try:
        document = json.loads(data or "")
    except ValueError:
        return
    found = document.get("resultData") if isinstance(document, dict) else None
    found = found.get("runData") if isinstance(found, dict) else None
    for name, held in (found if isinstance(found, dict) else {}).items():
        for execution in held if isinstance(held, list) else []:
            if isinstance(execution, dict):
                yield name, execution


def expected_times(payloads):
    found = defaultdict(list)
    for run, workflow, _, data in payloads:
        for name, execution in executions(data):
            if type(time := execution.get("executionTime")) is int and time < 2**63:
                found[workflow, name].append((run, time))
    return [
        (*key, len({r for r, _ in v}), len(v), sum(t for _, t in v), sum(t for _, t in v) / len(v), max(t for _, t in v))
        for key, v in found.items()
    ]


def items_of(execution):
    data = execution.get("data")
    ports = data.get("main") if isinstance(data, dict) else None
    for port in ports if isinstance(ports, list) else []:
        for item in port if isinstance(port, list) else []:
            if isinstance(item, dict) and isinstance(item.get("json"), dict):
                yield item["json"]


def expected_profile(payloads):
    kinds = {list: "array", bool: "boolean", type(None): "null", int: "number", float: "number", dict: "object", str: "string"}
    total, fields = defaultdict(int), defaultdict(list)
    for _, workflow, start, data in payloads:
        for name, execution in executions(data):
            for item in items_of(execution):
                total[workflow, name] += 1
                for field, value in item.items():
                    fields[workflow, name, field].append((kinds[type(value)], start))
    return [
        (*key, len(v), total[key[:2]], sorted({k for k, _ in v}), min(s for _, s in v), max(s for _, s in v))
        for key, v in fields.items()
    ]


def test_payload_reports(spark, root):
    payloads = list(recent_payloads(root))
    same(jobs.node_execution_times(spark, root), expected_times(payloads))
    same(jobs.output_field_profile(spark, root), expected_profile(payloads))


def test_edit_failure_impact(spark, root):
    by_workflow, week, expected = defaultdict(list), dt.timedelta(days=7), []
    for r in distinct_runs(root):
        if r["startedAt"]:
            by_workflow[r["workflowId"]].append((r["startedAt"], r["finished"] is False))
    for w in rows(root, "workflow_entity"):
        at = w["updatedAt"]
        if at > w["createdAt"]:
            before = [f for s, f in by_workflow[w["id"]] if at - week <= s < at]
            after = [f for s, f in by_workflow[w["id"]] if at <= s < at + week]
            rates = rate(sum(before), len(before)), rate(sum(after), len(after))
            change = None if None in rates else round(rates[1] - rates[0], 2)
            expected.append((w["id"], w["name"], at, len(before), sum(before), rates[0], len(after), sum(after), rates[1], change))
    same(jobs.edit_failure_impact(spark, root), expected)


def test_external_host_usage(spark, root):
    calls, active = defaultdict(list), {}
    for w in rows(root, "workflow_entity"):
        active[w["id"]] = w["active"]
        try:
            nodes = json.loads(w["nodes"] or "")
        except ValueError:
            continue
        for node in nodes if isinstance(nodes, list) else [nodes]:
            parameters = node.get("parameters") if isinstance(node, dict) else None
            url = parameters.get("url") if isinstance(parameters, dict) else None
            if isinstance(url, str) and (m := re.match("https?://([^/?#]*)", url, re.I)):
                host = re.sub(r":\d*$", "", m[1].rpartition("@")[2]).lower()
                if re.fullmatch("[a-z0-9.-]+", host):
                    calls[host].append((w["id"], node.get("name")))
    failures = defaultdict(list)
    for r in distinct_runs(root):
        if r["finished"] is False and r["startedAt"] and r["startedAt"] >= AS_OF - dt.timedelta(days=30):
            try:
                failures[r["workflowId"], json.loads(r["data"] or "")["resultData"]["error"]["node"]].append(r["startedAt"])
            except (ValueError, KeyError, TypeError):
                pass
    expected = []
    for host, held in calls.items():
        starts = [s for call in set(held) if call[1] is not None for s in failures[call]]
        used = {w for w, _ in held}
        expected.append((host, len(held), len(used), sum(active[w] is True for w in used), len(starts), max(starts, default=None)))
    same(jobs.external_host_usage(spark, root), expected)


def parsed(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def recent_by_workflow(root):
    found = defaultdict(list)
    for r in distinct_runs(root):
        if r["startedAt"] and r["startedAt"] >= AS_OF - dt.timedelta(days=30):
            found[r["workflowId"]].append((r["finished"] is False, r["startedAt"]))
    return found


def test_credential_failure_share(spark, root):
    users, runs, expected = defaultdict(set), recent_by_workflow(root), []
    for w in rows(root, "workflow_entity"):
        nodes = parsed(w["nodes"])
        for node in nodes if isinstance(nodes, list) else [nodes]:
            slots = node.get("credentials") if isinstance(node, dict) else None
            for ref in slots.values() if isinstance(slots, dict) else []:
                users[ref.get("id") if isinstance(ref, dict) else None].add(w["id"])
    for c in rows(root, "credentials_entity"):
        held = [[bad for bad, _ in runs[w]] for w in users[c["id"]]]
        n, bad = sum(map(len, held)), sum(map(sum, held))
        expected.append((c["id"], c["name"], c["type"], len(held), sum(map(any, held)), n, bad, rate(bad, n)))
    same(jobs.credential_failure_share(spark, root), expected)


def test_unhandled_failures(spark, root):
    stored, runs, expected = rows(root, "workflow_entity"), recent_by_workflow(root), []
    for w in stored:
        settings = parsed(w["settings"])
        target = settings.get("errorWorkflow") if isinstance(settings, dict) else None
        target = target if isinstance(target, str) and target else None
        starts = [s for bad, s in runs[w["id"]] if bad]
        if starts and target not in {v["id"] for v in stored}:
            expected.append((w["id"], w["name"], w["active"], "deleted" if target else "none_set", target, len(starts), max(starts)))
    same(jobs.unhandled_failures(spark, root), expected)


def test_deleted_error_workflows(spark):
    # made-up workflows: one calls a deleted error workflow, one a stored one, one none
    settings = {"a": '{"errorWorkflow":"gone"}', "b": '{"errorWorkflow":"a"}', "c": '{"errorWorkflow":5}'}
    at = dt.datetime(2024, 5, 20, tzinfo=UTC)
    wf = spark.createDataFrame([(i, i, True, at, at, None, None, s) for i, s in settings.items()], TABLES["workflow_entity"])
    ex = spark.createDataFrame([(n, i, False, "cli", at, None, None, None) for n, i in enumerate("abcc")], TABLES["execution_entity"])
    same(unhandled_failures(wf, ex, AS_OF), [("a", "a", True, "deleted", "gone", 1, at), ("c", "c", True, "none_set", None, 2, at)])
