"""Shared pieces of the corpus jobs: row identity, text columns, scratch tables.

Every job reads an id column and a text column and ignores all others, so extra
columns never clash with its own. Two rows are the same document when both id
and text are equal; `text_hash` tells apart rows that share an id but not a text.
A null text is handled as an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.session import run_folder
from matchcast.sources.staging import materialize

# The white space that separates words and surrounds lines: tab to carriage
# return, and the space.
WORD = r"[^\x20\x09-\x0D]+"


def identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **more: str) -> DataFrame:
    """Columns doc_id (bigint), text (never null) and text_hash of every row.

    More columns can be taken along as strings: new name = column.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"),
                       F.xxhash64(text).alias("text_hash"),
                       *[F.col(column).cast("string").alias(name) for name, column in more.items()])


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a reused intermediate table to the shared folder and scan it from there."""
    return materialize(df, run_folder(df.sparkSession, job))


def documents(spark: SparkSession, base_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
