"""Exact duplicates by an extendible-hash index on shared files.

The index holds one entry for each different text: its 64-bit hash code, its
SHA-256, the largest id and the number of rows. Texts with equal codes are told apart
by comparing their bytes, so a bucket may chain entries of one code. Buckets are
ranges of codes (the leading `depth` bits) and files of their own: one task writes a
bucket. A bucket with more than `capacity` entries doubles the directory and is split
in two; the other buckets stay as they are. Every row then finds its text's entry.

Copies are merged before the shuffle, so a text that fills a third of the table
reaches the index as a few rows. Only DataFrame functions run.
A null text equals an empty one. Rows that repeat both id and text count as rows of
their group and are all marked as kept if their id is the one that stays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tables import identified
from matchcast.session import run_folder

MOST_BITS = 30
ENTRY = "code bigint, text_sha256 string, keep_id bigint, group_size bigint"


def _bucket(depth: int) -> Column:
    """The leading `depth` bits of the code."""
    return F.shiftrightunsigned("code", 64 - depth).cast("int") if depth else F.lit(0)


def _write_buckets(entries: DataFrame, depth: int, folder: str) -> DataFrame:
    """Write the entries, one file folder for each bucket, and scan them from there."""
    path = f"{folder}/depth={depth}"
    entries.withColumn("bucket", _bucket(depth)).repartition("bucket").write.partitionBy("bucket").parquet(path)
    return entries.sparkSession.read.schema(f"{ENTRY}, bucket int").parquet(path)


def text_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               capacity: int = 1_000_000) -> DataFrame:
    """Entries (code, text_sha256, keep_id, group_size) of all different texts."""
    folder = run_folder(docs.sparkSession, "text_index")
    rows = identified(docs, id_col, text_col).withColumnRenamed("text_hash", "code")
    entries = rows.groupBy("code", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).select(
        "code", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    # Half full on average, so that few buckets need a split.
    depth = min(MOST_BITS, math.ceil(math.log2(max(1.0, 2 * docs.count() / capacity))))
    newest, index = _write_buckets(entries, depth, folder), None
    while True:
        sizes = newest.groupBy("bucket").agg(F.count("*").alias("n"))
        overfull = sizes.filter(F.col("n") > capacity).select("bucket")
        if depth == MOST_BITS or overfull.isEmpty():
            return (newest if index is None else index.union(newest)).drop("bucket")
        settled = newest.join(overfull, "bucket", "left_anti")
        index = settled if index is None else index.union(settled)
        depth += 1
        newest = _write_buckets(newest.join(overfull, "bucket", "left_semi").drop("bucket"), depth, folder)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = 1_000_000) -> DataFrame:
    """Every row's doc_id, keep_id, group_size, kept and text_sha256."""
    index = text_index(docs, id_col, text_col, capacity)
    rows = identified(docs, id_col, text_col).select(
        "doc_id", F.col("text_hash").alias("code"), F.sha2("text", 256).alias("text_sha256"))
    return rows.join(index, ["code", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
