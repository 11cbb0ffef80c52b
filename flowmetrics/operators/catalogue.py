"""Catalogue and lifecycle reports: credentials, tags, names, creation and clean-up candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import flag_count, instant, recent, shifted
from flowmetrics.functions.json import node_count, parse_nodes
from flowmetrics.functions.text import nfkc, squash_lower, trim_lower
from flowmetrics.functions.time import utc_month_start, whole_units_between
from flowmetrics.operators.documents import credential_slots
from flowmetrics.operators.runs import distinct_runs

#: Runs of letters and digits, and of what stands between them.
_RUNS = ("[A-Za-z0-9]+", "[^A-Za-z0-9]+")


def _mentions(text, cred_id):
    """``text`` LIKE ``%id%``: only ``_`` and ``%`` of an id are special, a backslash is not."""
    return F.like(text, F.concat(F.lit("%"), F.replace(cred_id, F.lit("\\"), F.lit("\\\\")), F.lit("%")))


def _longest(runs):
    return F.aggregate(runs, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))


def _substring_hits(cred: DataFrame, wf: DataFrame) -> DataFrame:
    """(credential id, workflow id) pairs where the nodes text matches ``LIKE '%' || id || '%'``.

    Linear, shuffle-based matching instead of a credentials-times-workflows theta join: the
    longest alphanumeric run of an id is a literal of its LIKE pattern, and can only occur inside
    one maximal alphanumeric run of the text. It is equi-joined with the same-length substrings of
    those runs. An id without letters or digits is joined by its longest run of other literals in
    the same way. Wholly alphanumeric ids match exactly there; others are then checked with LIKE
    on the candidate pairs only. Ids of wildcards alone are left to :func:`_wildcard_counts`.
    """
    ids = cred.select(F.col("id").alias("cred_id")).distinct()
    texts = wf.where(F.col("nodes").isNotNull()).select(F.col("id").alias("workflow_id"), "nodes")
    plain = F.col("cred_id").rlike("^[A-Za-z0-9]+$")
    alnum = _longest(F.regexp_extract_all("cred_id", F.lit(_RUNS[0]), 0))
    other = _longest(F.regexp_extract_all("cred_id", F.lit("[^%_]+"), 0))
    seeds = (
        ids.select("cred_id", plain.alias("plain"), (F.length(alnum) == 0).cast("int").alias("kind"),
                   F.when(F.length(alnum) > 0, alnum).otherwise(other).alias("seed"))
        .where(F.length("seed") > 0)
    )
    # at most the lengths up to that of the longest id
    lengths = seeds.select("kind", F.length("seed").alias("n")).distinct().collect()
    hits = seeds.select("cred_id", F.lit("").alias("workflow_id")).limit(0)
    for kind, runs in enumerate(_RUNS):
        sizes = sorted(r.n for r in lengths if r.kind == kind)
        if not sizes:
            continue
        tokens = texts.select(
            "workflow_id", F.explode(F.array_distinct(F.regexp_extract_all("nodes", F.lit(runs), 0))).alias("run")
        )

        def cuts(size):
            starts = F.sequence(F.lit(1), F.length("run") - F.lit(size - 1))
            parts = F.transform(starts, lambda at: F.substring(F.col("run"), at, F.lit(size)))
            return F.when(F.length("run") >= size, parts).otherwise(F.array().cast("array<string>"))

        grams = tokens.select("workflow_id", F.explode(F.concat(*map(cuts, sizes))).alias("seed"))
        # the join comes first, so that only matching substrings are shuffled to drop repeats
        pairs = grams.join(seeds.where(F.col("kind") == kind), "seed").select("cred_id", "workflow_id", "plain").distinct()
        checked = pairs.where(~F.col("plain")).join(texts, "workflow_id").where(_mentions(F.col("nodes"), F.col("cred_id")))
        hits = hits.union(pairs.where("plain").select("cred_id", "workflow_id")).union(checked.select("cred_id", "workflow_id"))
    return hits


def _wildcard_counts(cred: DataFrame, wf: DataFrame) -> DataFrame:
    """Workflows per credential id made of ``_`` and ``%`` alone: those of at least that many ``_``."""
    wild = cred.where(F.col("id").rlike("^[%_]*$")).select(
        F.col("id").alias("cred_id"), F.length(F.replace("id", F.lit("%"), F.lit(""))).alias("least")).distinct()
    least = sorted(r[0] for r in wild.select("least").distinct().collect())
    if not least:
        return wild.select("cred_id", F.lit(0).cast("bigint").alias("workflows_using"))
    by_least = wf.agg(F.map_from_arrays(
        F.array(*map(F.lit, least)),
        F.array(*[F.countDistinct(F.when(F.length("nodes") >= n, F.col("id"))) for n in least]),
    ).alias("counts"))
    counts = by_least.select(F.explode("counts").alias("least", "workflows_using"))
    return wild.join(counts, "least").select("cred_id", "workflows_using")


def credential_usage(cred: DataFrame, wf: DataFrame, match: str = "substring") -> DataFrame:
    """Per credential, the distinct workflows whose nodes text mentions its id.

    ``match='substring'`` finds the id anywhere in the text, also inside a longer id, with
    ``_`` and ``%`` in an id acting as LIKE wildcards. ``match='exact'`` counts only
    references by id in a node's credential slot.
    """
    if match == "exact":
        exact = credential_usage_exact(cred, wf)
        counts = exact.select(F.col("id").alias("cred_id"), "workflows_using")
    else:
        counts = (
            _substring_hits(cred, wf)
            .groupBy("cred_id")
            .agg(F.count(F.lit(1)).alias("workflows_using"))
            .union(_wildcard_counts(cred, wf))
        )
    return (
        cred.select(F.col("id").alias("cred_id"), "name", "type", "createdAt", "updatedAt")
        .join(counts, "cred_id", "left")
        .select(
            "name",
            "type",
            F.coalesce("workflows_using", F.lit(0)).cast("bigint").alias("workflows_using"),
            "createdAt",
            "updatedAt",
            "cred_id",
        )
        .orderBy(F.col("workflows_using").desc(), F.col("cred_id").asc())
        .drop("cred_id")
    )


def credential_usage_exact(cred: DataFrame, wf: DataFrame) -> DataFrame:
    """Per credential, workflows and node slots that reference it by id (exact equality).

    Slots are aggregated per credential id before the join back to the credential table.
    """
    per = (
        credential_slots(wf)
        .where(F.col("credential_id").isNotNull())
        .groupBy(F.col("credential_id").alias("id"))
        .agg(F.countDistinct("workflow_id").alias("w"), F.count(F.lit(1)).alias("r"))
    )
    return (
        cred.select("id", "name", "type")
        .join(per, "id", "left")
        .select(
            "id",
            "name",
            "type",
            F.coalesce("w", F.lit(0)).cast("bigint").alias("workflows_using"),
            F.coalesce("r", F.lit(0)).cast("bigint").alias("node_refs"),
        )
        .orderBy(F.col("workflows_using").desc(), F.col("id").asc())
    )


def credential_staleness(cred: DataFrame, wf: DataFrame, as_of=None, stale_days: int = 180) -> DataFrame:
    """Credentials not edited for ``stale_days`` before ``as_of``, with the workflows still using them.

    Use is an exact id in a node's credential slot. ``workflows`` and ``active_workflows``
    count distinct referencing workflows, all and active ones; stale credentials nobody uses
    appear with zeros, as clean-up candidates. ``days_since_update`` is whole elapsed days.
    References are counted per credential id inside the workflow rows and one aggregate,
    before the join to the credential table.
    """
    refs = (
        wf.select(
            F.col("id").alias("workflow_id"),
            "active",
            F.explode(
                F.flatten(
                    F.transform(
                        F.coalesce(parse_nodes("nodes", ("credentials",)), F.array()),
                        lambda n: F.coalesce(F.map_values(n["credentials"]), F.array()),
                    )
                )
            ).alias("ref"),
        )
        .select("workflow_id", "active", F.col("ref.id").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    per = refs.groupBy("id").agg(
        F.count(F.lit(1)).alias("w"), F.count_if(F.col("active") == F.lit(True)).alias("a")
    )
    stale = cred.where(F.col("updatedAt") < shifted(as_of, days=stale_days)).select("id", "name", "type", "updatedAt")
    return (
        stale.join(per, "id", "left")
        .select(
            "id",
            "name",
            "type",
            "updatedAt",
            whole_units_between(F.col("updatedAt"), instant(as_of), 86_400).alias("days_since_update"),
            F.coalesce("w", F.lit(0)).cast("bigint").alias("workflows"),
            F.coalesce("a", F.lit(0)).cast("bigint").alias("active_workflows"),
        )
        .orderBy(F.col("active_workflows").desc(), F.col("updatedAt").asc(), F.col("id").asc())
    )


def dangling_credential_refs(wf: DataFrame, cred: DataFrame) -> DataFrame:
    """Node credential slots whose id is missing or names no stored credential."""
    known = cred.select(F.col("id").alias("credential_id"))
    return (
        credential_slots(wf)
        .join(known, "credential_id", "left_anti")
        .select("workflow_id", "node_index", "node_name", "credential_type", "credential_id")
    )


def credential_type_usage(cred: DataFrame, wf: DataFrame) -> DataFrame:
    """Per credential type: stored credentials, node slots with that key, and workflows using it."""
    stored = cred.groupBy(F.col("type").alias("credential_type")).agg(F.count(F.lit(1)).alias("credentials"))
    slots = credential_slots(wf).groupBy("credential_type").agg(
        F.count(F.lit(1)).alias("slot_refs"), F.countDistinct("workflow_id").alias("workflows_using")
    )
    return (
        stored.join(slots, "credential_type", "full_outer")
        .select(
            "credential_type",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("credentials", "slot_refs", "workflows_using")],
        )
        .orderBy(F.col("slot_refs").desc(), F.col("credential_type").asc_nulls_first())
    )


def tag_summary(tags: DataFrame, wf_tags: DataFrame) -> DataFrame:
    """Distinct workflows per tag; unused tags and bridge rows naming no tag are absent."""
    per = wf_tags.groupBy("tagId").agg(F.countDistinct("workflowId").alias("workflow_count"))
    return (
        per.join(tags.select(F.col("id").alias("tagId"), F.col("name").alias("tag_name")), "tagId", "inner")
        .orderBy(F.col("workflow_count").desc(), F.col("tagId").asc())
        .select("tag_name", "workflow_count")
    )


def workflow_creation_trend(wf: DataFrame) -> DataFrame:
    """Workflows created per UTC month, and how many of them are active now."""
    return (
        wf.groupBy(utc_month_start("createdAt").alias("creation_month"))
        .agg(
            F.count(F.lit(1)).alias("workflows_created"),
            flag_count(F.col("active") == F.lit(True)).alias("currently_active"),
        )
        .orderBy(F.col("creation_month").desc())
    )


def recently_updated_workflows(wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30, limit: int = 20) -> DataFrame:
    """The most recently edited workflows, their age at last edit and their recent runs.

    The top ``limit`` workflows are chosen first; their ids (at most ``limit`` rows, a proven
    bound) are broadcast to pick their runs, so no other workflow's runs are shuffled.
    """
    top = (
        wf.where(F.col("updatedAt") > F.col("createdAt"))
        .select("id", "name", "active", "createdAt", "updatedAt")
        .orderBy(F.col("updatedAt").desc(), F.col("id").asc())
        .limit(limit)
    )
    ids = top.select(F.col("id").alias("workflowId"))
    theirs = ex.where(recent(as_of, days)).join(F.broadcast(ids), "workflowId", "left_semi")
    runs = distinct_runs(theirs, ["workflowId"])
    per = runs.groupBy(F.col("workflowId").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return (
        top.join(per, "id", "left")
        .select(
            "id",
            "name",
            "active",
            "createdAt",
            "updatedAt",
            whole_units_between(F.col("createdAt"), F.col("updatedAt"), 86_400).alias("days_since_creation"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("execution_count_last_30_days"),
        )
        .orderBy(F.col("updatedAt").desc(), F.col("id").asc())
    )


def unused_workflows(wf: DataFrame, ex: DataFrame) -> DataFrame:
    """Workflows with no nodes or no runs ever; an unreadable node list qualifies only by no runs."""
    runs = distinct_runs(ex, ["workflowId", "startedAt"])
    per = runs.groupBy(F.col("workflowId").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.max("startedAt").alias("last_execution")
    )
    base = wf.select("id", "name", "active", node_count("nodes").alias("node_count"), "createdAt", "updatedAt")
    return (
        base.join(per, "id", "left")
        .select(
            "id",
            "name",
            "active",
            "node_count",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("execution_count"),
            "last_execution",
            "createdAt",
            "updatedAt",
        )
        .where((F.col("node_count") == 0) | (F.col("execution_count") == 0))
        .orderBy(F.col("updatedAt").desc(), F.col("id").asc())
    )


def tag_name_conflicts(tags: DataFrame) -> DataFrame:
    """Tags whose names agree after NFKC, trimming and lower-casing."""
    return (
        tags.select("id", trim_lower(nfkc(F.col("name"))).alias("normalized_name"))
        .groupBy("normalized_name")
        .agg(F.count(F.lit(1)).alias("tag_count"), F.array_sort(F.collect_list("id")).alias("tag_ids"))
        .where(F.col("tag_count") >= 2)
        .orderBy("normalized_name")
    )


def workflow_name_collisions(wf: DataFrame) -> DataFrame:
    """Workflow names shared after NFKC, white-space collapsing and lower-casing."""
    return (
        wf.select("id", "active", squash_lower(nfkc(F.col("name"))).alias("normalized_name"))
        .groupBy("normalized_name")
        .agg(
            F.count(F.lit(1)).alias("workflow_count"),
            F.count_if(F.col("active") == F.lit(True)).alias("active_count"),
            F.array_sort(F.collect_list("id")).alias("workflow_ids"),
        )
        .where(F.col("workflow_count") >= 2)
    )
