"""From raw documents to token files for training, stage by stage.

Each stage takes the documents that the one before it kept, and its decisions
take effect there:

1. toxicity: documents that score as toxic go
2. near duplicates: of each group of similar documents, the one with the
   smallest doc_id stays
3. benchmark decontamination: documents that repeat benchmark passages go
4. source mix: documents are dropped, kept or repeated so that the words of
   each source come near its target
5. token files: what is left is written as token ids; the result lists what
   each document has in the files

Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm import contamination, jaccard_join, mixing, queries, toxicity
from routeflow.session import bounded_broadcast, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, queries.table(spark, sf_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    similar = jaccard_join.similar_documents(docs)
    others = similar.where("doc_id <> component_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(bounded_broadcast(others), F.col("doc_id") == F.col("_other"), "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that repeat a doc_id, if there are any, are taken as often as the first of them."""
    taken = (
        mixing.mix_sources(docs).where("copies > 0")
        .groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").alias("_copies"))
    )
    copies = docs.join(bounded_broadcast(taken), F.col("doc_id") == F.col("_taken"))
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.token_file_digest(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{i + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
