"""The operators applied to the tables of a data folder.

Each function takes a session and the folder, and reads whole tables.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm import (
    centroid_clusters,
    code_secrets,
    contamination,
    jaccard_join,
    languages,
    mixing,
    personal_data,
    quality,
    repeated_text,
    token_files,
    toxicity,
    vector_codes,
    vector_duplicates,
)
from routeflow.session import bounded_broadcast, scratch_path


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list what each document has there."""
    return token_file_digest(spark, table(spark, sf_dir, "documents"))


def token_file_digest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = scratch_path(spark, "token_files")
    token_files.write_token_files(docs, path, default_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    hits = contamination.benchmark_hits(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    n_hit = contamination.n_hit_words()
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of all documents in which sources weigh 5, 2, 1 by turns and have 150% of all words."""
    return mixing.mix_sources(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def fold(doc_id: str, n: int) -> F.Column:
    """Number of a document's fold among ``n``, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % n


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside fold 0 of 5."""
    labels = table(spark, sf_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = toxicity.score_toxicity(table(spark, sf_dir, "documents"), labels)
    return scores.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents that share at least 80% of their 5-word shingles."""
    return jaccard_join.similar_documents(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from documents with a language outside fold 2 of 4."""
    docs = table(spark, sf_dir, "documents")
    found = languages.predict_languages(docs, docs.where((fold("doc_id", 4) != 2) & F.col("lang").isNotNull()))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def _listed(spans: str, kinds: tuple[str, ...]) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def _count(spans: str, kind: int) -> F.Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def documents_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    kinds = personal_data.KINDS
    return personal_data.find_personal_data(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[_count("base", i).alias(f"n_{kind}") for i, kind in enumerate(kinds)],
        F.sha2(_listed("base", kinds), 256).alias("base_sha256"),
        _listed("spans", kinds).alias("spans"),
    )


def documents_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    kinds = code_secrets.KINDS
    return code_secrets.find_secrets(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[_count("base", i).alias(f"n_{kind}") for i, kind in enumerate(kinds[:3])],
        F.sha2(_listed("base", kinds), 256).alias("base_sha256"),
        _listed("spans", kinds).alias("spans"),
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all embeddings linked by a cosine of at least 0.9; the first of each is kept."""
    found = vector_duplicates.similar_vectors(table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and what is left without it."""
    return repeated_text.remove_repeated_text(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )


def _digest(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters, with each cluster's inertia and a digest of its centroid."""
    found, centroids = centroid_clusters.cluster_vectors(table(spark, sf_dir, "embeddings"))
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia[c], sum(inertia.values()), _digest(centroids[c])) for c in sorted(inertia)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside fold 0 of 5."""
    labels = table(spark, sf_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = quality.score_quality(table(spark, sf_dir, "documents"), labels, ("n_chars",))
    return scores.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings compressed to four bytes each, with the squared error of each and of its label."""
    found, books = vector_codes.compress_vectors(table(spark, sf_dir, "embeddings"))
    errors = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.join(bounded_broadcast(errors), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256")
    )
