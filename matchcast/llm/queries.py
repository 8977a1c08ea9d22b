"""The corpus jobs over the landed tables: functions of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.collocations import mine_phrases
from matchcast.llm.exact_dedup import exact_duplicates
from matchcast.llm.language import host_of, identify, learn_languages, read_pages
from matchcast.llm.line_dedup import drop_shared_lines
from matchcast.llm.main_text import extract_main_text
from matchcast.llm.mixture import taken_words
from matchcast.llm.near_dedup import near_duplicates
from matchcast.llm.packing import pack_documents
from matchcast.llm.piece_encoding import encode_pieces
from matchcast.llm.quality import score_quality, train
from matchcast.llm.tables import documents, identified, tokenizer_file, written
from matchcast.llm.token_counts import count_tokens
from matchcast.llm.vector_clusters import cluster_vectors
from matchcast.llm.vector_dedup import vector_duplicates


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that at least three documents share stay only in the latest of them."""
    kept = drop_shared_lines(documents(spark, base_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(documents(spark, base_dir), words=2)


def piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as piece ids, with a check that decoding restores its text."""
    return encode_pieces(documents(spark, base_dir), tokenizer_file("piece_bpe_32k.model"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return count_tokens(documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(documents(spark, base_dir, "pages"))


def exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the latest id of each stays."""
    return exact_duplicates(documents(spark, base_dir))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return taken_words(documents(spark, base_dir))


def vector_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return vector_duplicates(documents(spark, base_dir, "embeddings"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of good quality."""
    docs = documents(spark, base_dir)
    return score_quality(docs, train(docs, documents(spark, base_dir, "labels")))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page and every document.

    Pages bring markup, address and host; they also teach the text frequencies. Documents
    have their text and their source, which takes the place of a host.
    """
    pages = written(read_pages(documents(spark, base_dir, "pages")), "page_texts")
    model = learn_languages(pages)
    found = identify(pages.withColumn("host", host_of(F.col("url"))), model)
    texts = document_texts(documents(spark, base_dir))
    return identify(texts, model).withColumnRenamed("row_id", "doc_id").withColumn(
        "page_id", F.lit(None).cast("bigint")).unionByName(
        found.withColumnRenamed("row_id", "page_id").withColumn("doc_id", F.lit(None).cast("bigint")))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance, and a digest of the cluster's centroid."""
    found = cluster_vectors(documents(spark, base_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    packed = pack_documents(documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_texts(docs: DataFrame) -> DataFrame:
    """Documents as texts to identify: no markup or address, the source as host."""
    return identified(docs, host="source").select(
        F.col("doc_id").alias("row_id"), "text", F.lit(None).cast("string").alias("declared"),
        F.lit(None).cast("string").alias("url"), "host")
