"""Training corpus from raw documents: filter, deduplicate, clean and pack.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept. All but the
last return the columns of ``docs``. :func:`run` writes every stage's result and reads it back, so
a lost executor costs no more than the stage at hand; only the last result is kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.decontamination import cut_words, find_benchmark
from flowmetrics.llm.jobs import TOKENIZER
from flowmetrics.llm.language import identify_language, learn_languages
from flowmetrics.llm.near_duplicates import drop_near_duplicates
from flowmetrics.llm.packing import pack_documents
from flowmetrics.llm.secret_scan import redact, scan_secrets
from flowmetrics.llm.tokens import tokenizer_file
from flowmetrics.session import work_dir
from flowmetrics.sources.files import remove
from flowmetrics.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, with that language in ``lang``.

    Languages are learned from the labelled documents. Where none is labelled, no document can be
    rejected, and all stay as they are.
    """
    content = learn_languages(docs)
    if not content:
        return docs
    found = identify_language(docs, content)
    return found.where("accepted").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the benchmark's passages; what holds nothing else goes."""
    found = find_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    clean = found.withColumn("text", cut_words(F.col("text"), F.col("benchmark_spans")))
    emptied = (F.size("benchmark_spans") > 0) & ~F.col("text").rlike(r"[\p{L}\p{N}]")
    return _measured(clean.where(~emptied), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    found = scan_secrets(docs)
    clean = found.withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    return _measured(clean, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))


def _measured(clean: DataFrame, docs: DataFrame) -> DataFrame:
    """``clean`` with the columns of ``docs``, of which ``n_chars``, if there, is counted anew."""
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``sf_dir``, through all stages."""
    folder = f"{work_dir(spark)}/corpus/{uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    before = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove(spark, f"{folder}/{before}")  # written above, and read for the last time
        before = name
    return docs
