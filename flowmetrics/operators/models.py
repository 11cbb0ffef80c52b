"""Learned models over runs and workflow structure, with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import instant, shifted
from flowmetrics.functions.json import node_count, parse_nodes
from flowmetrics.functions.sequences import ordered_context, time_bucket
from flowmetrics.functions.time import utc_hour
from flowmetrics.operators.runs import distinct_runs
from flowmetrics.session import work_dir


def _rate(train: DataFrame, key: str, prior, weight: float) -> DataFrame:
    """Smoothed failure rate and log volume per value of ``key`` (target encoding)."""
    return train.groupBy(key).agg(
        ((F.sum("label") + F.lit(weight) * prior) / (F.count(F.lit(1)) + F.lit(weight))).alias(f"{key}_rate"),
        F.log1p(F.count(F.lit(1))).alias(f"{key}_volume"),
    )


def run_failure_model(
    ex: DataFrame, wf: DataFrame, as_of=None, holdout_days: int = 7, smoothing: float = 20.0
) -> DataFrame:
    """Chance that a run fails, learnt from runs before the last ``holdout_days`` and scored on them.

    Inputs are known when a run starts. From the workflow's earlier runs: the outcome of the
    previous run, the smoothed failure share of all earlier runs and their number (running
    counts computed per hour bucket, so a hot workflow is not ordered in one task). From the
    training runs: smoothed failure rates per trigger mode and per start hour (one row per
    value, broadcast). A logistic regression combines their log-odds. Runs with a NULL
    ``finished`` flag are not labels but are scored. ``wf`` is accepted for symmetry with the
    other reports; workflow attributes showed no signal beyond the workflow's own history.
    """
    cut = shifted(as_of, days=holdout_days)
    runs = distinct_runs(
        ex.where(F.col("startedAt") <= instant(as_of)),
        ["workflowId", "mode", "startedAt", "finished"],
    ).select(
        "id",
        F.coalesce("workflowId", F.lit("")).alias("wf"),
        F.coalesce("mode", F.lit("")).alias("md"),
        utc_hour("startedAt").alias("hr"),
        "startedAt",
        F.when(F.col("finished").isNotNull(), (~F.col("finished")).cast("double")).alias("label"),
    )
    runs = runs.withColumn("fail01", F.coalesce(F.col("label"), F.lit(0.0)).cast("int")).withColumn(
        "has01", F.col("label").isNotNull().cast("int")
    )
    # The overall failure share of the training runs: one number, computed once, that smooths
    # every rate below and stands in for a missing previous outcome.
    labelled = runs.where((F.col("startedAt") < cut) & F.col("label").isNotNull())
    prior = F.lit(labelled.agg(F.avg("label")).first()[0] or 0.0)
    history = ordered_context(
        runs, "wf", ["startedAt", "id"], time_bucket("startedAt"), previous="label", running=["fail01", "has01"]
    )
    earlier_fail = F.col("cum_fail01") - F.col("fail01")
    earlier_n = F.col("cum_has01") - F.col("has01")
    history = history.select(
        "id",
        "md",
        "hr",
        "startedAt",
        "label",
        F.coalesce(F.col("prev_label"), F.lit(prior)).alias("prev_failed"),
        ((earlier_fail + F.lit(smoothing) * prior) / (earlier_n + F.lit(smoothing))).alias("wf_rate"),
        F.log1p(earlier_n.cast("double")).alias("wf_volume"),
    )
    # The windowed history feeds the two encodings, the fit and the scoring; it is written
    # once to the shared checkpoint folder so that none of them re-runs the windows.
    work_dir(ex.sparkSession)
    history = history.checkpoint(eager=True)
    train = history.where((F.col("startedAt") < cut) & F.col("label").isNotNull())
    scored = history.where(F.col("startedAt") >= cut)
    encodings = [(_rate(train, k, prior, smoothing), k) for k in ("md", "hr")]

    def logit(c):
        return F.log(c / (F.lit(1.0) - c))

    def featurise(df: DataFrame) -> DataFrame:
        for enc, key in encodings:
            df = df.join(F.broadcast(enc), key, "left")
        return df.select(
            "id",
            "label",
            "prev_failed",
            "wf_volume",
            logit(F.col("wf_rate")).alias("wf_logit"),
            *[logit(F.coalesce(F.col(f"{k}_rate"), F.lit(prior))).alias(f"{k}_logit") for k in ("md", "hr")],
        )

    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["prev_failed", "wf_logit", "wf_volume", "md_logit", "hr_logit"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    ).fit(featurise(train))
    out = model.transform(featurise(scored))
    return out.select("id", vector_to_array("probability")[1].alias("failure_probability"))


def workflow_clusters(wf: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Group workflows into ``k`` structural families by their node-type make-up.

    Each workflow is a vector of node-type counts (every type that occurs),
    scaled to unit length, clustered with k-means. Every workflow gets a row; ``family`` names
    the cluster by its three heaviest types.
    """
    types = wf.select(
        "id",
        "name",
        node_count("nodes").alias("node_count"),
        F.coalesce(
            F.filter(F.transform(parse_nodes("nodes", ("type",)), lambda n: n["type"]), lambda t: t.isNotNull()),
            F.array().cast("array<string>"),
        ).alias("types"),
    ).checkpoint()  # the fit reads it many times
    vocabulary = types.select(F.explode("types").alias("t")).agg(F.countDistinct("t")).first()[0]
    fitted = Pipeline(
        stages=[
            CountVectorizer(inputCol="types", outputCol="counts", vocabSize=max(1, vocabulary), minDF=1.0),
            Normalizer(inputCol="counts", outputCol="features", p=2.0),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(types)
    vocab = fitted.stages[0].vocabulary
    centers = fitted.stages[2].clusterCenters()
    names = [
        (i, ", ".join(vocab[j] for j in sorted(range(len(c)), key=lambda j: -c[j])[:3] if c[j] > 0))
        for i, c in enumerate(centers)
    ]
    families = wf.sparkSession.createDataFrame(names, "cluster int, family string")
    return (
        fitted.transform(types)
        .select("id", "name", "node_count", F.col("cluster").cast("int").alias("cluster"))
        .join(F.broadcast(families), "cluster", "left")
        .select("id", "name", "node_count", "cluster", "family")
    )
