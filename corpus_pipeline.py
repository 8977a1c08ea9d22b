"""From raw documents to training data: five stages, each a job of its own.

A stage takes (spark, docs, base_dir) and returns a DataFrame; its result is written and read
again before the next one starts, so a stopped run can go on from there. All stages but the
last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.language import identify, learn_languages, read_pages
from matchcast.llm.line_dedup import drop_shared_lines
from matchcast.llm.mixture import mixed_documents
from matchcast.llm.near_dedup import near_duplicates
from matchcast.llm.piece_encoding import encode_pieces
from matchcast.llm.queries import document_texts
from matchcast.llm.tables import documents, tokenizer_file, written


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among the given ones (column _dropped)."""
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_dropped")), "left_anti")


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(columns)


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the web pages teach.

    If no page declares its language, nothing speaks against any document and all stay.
    """
    model = learn_languages(written(read_pages(documents(spark, base_dir, "pages")), "page_texts"))
    if not len(model.gains):
        return docs
    found = identify(document_texts(docs), model)
    return _without(docs, found.filter("not accepted").select(F.col("row_id").alias("_dropped")))


def without_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that a later document holds too."""
    return _with_length(drop_shared_lines(docs), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return _without(docs, near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("_dropped")))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; some come twice, some in part."""
    return _with_length(mixed_documents(docs), docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as piece ids."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_shared_lines),
    ("near dedup", without_near_copies),
    ("source mixture", mixed),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of `base_dir`."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
