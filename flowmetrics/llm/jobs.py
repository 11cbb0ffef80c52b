"""Jobs over a folder of tables: each takes ``(spark, root)`` and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.decontamination import contamination_report
from flowmetrics.llm.language import identify_language, learn_languages
from flowmetrics.llm.near_duplicates import near_duplicates
from flowmetrics.llm.packing import pack_documents
from flowmetrics.llm.secret_scan import secret_report
from flowmetrics.llm.sharding import size_of, write_shards
from flowmetrics.llm.token_counts import count_tokens
from flowmetrics.llm.tokens import tokenizer_file
from flowmetrics.llm.top_scores import scaled, top_scores
from flowmetrics.llm.toxicity import learn_toxicity, score_toxicity
from flowmetrics.session import work_dir
from flowmetrics.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _draw(parts: int):
    """Part of a document, from 0, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def secrets_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document, by kind and place."""
    return secret_report(read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents").withColumn("held_out", F.coalesce(_draw(4) == 2, F.lit(False)))
    content = learn_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), content).drop("text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, root, "documents").withColumn("held_out", F.coalesce(_draw(5) == 0, F.lit(False)))
    labels = read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth one, in 64ths."""
    vectors = read(spark, root, "embeddings").select("vec_id", scaled(F.col("embedding"), 64).alias("vector"))
    return top_scores(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens, with checksums of the ids."""
    pieces = pack_documents(read(spark, root, "documents"), tokenizer_file(TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(TOKENIZER)).drop("text")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the smallest id is kept."""
    return near_duplicates(read(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in eight shards of equal bytes, which are written to the work folder."""
    stored = write_shards(read(spark, root, "documents"), f"{work_dir(spark)}/shards/{uuid4().hex}", shards=8)
    return stored.select(
        "doc_id", size_of(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
