"""Removal of lines that many documents share.

A line's key is the line without surrounding white space and with A-Z in lower
case. A key of at least `min_length` code points that occurs in `min_documents`
documents or more keeps its lines only in the document with the largest id.

The keys (128-bit hashes, never texts) are range-partitioned by key and
document and sorted, so equal keys of different documents stand next to each
other, latest document first. One pass over the sorted rows then decides each
row from its neighbours alone: a row goes when its predecessor has the same key
(so a later document holds the line) and the run is at least `min_documents`
long, which at most `min_documents` rows around it show. A line that occurs
everywhere therefore spreads over as many tasks as its rows need; the few rows
at partition borders are exchanged through the driver (a fixed number for each
partition). The result is a compressed bitmap of kept lines for each document.

A null text counts as empty: one empty line, which stays. Rows with the same id
and text are one document and get the same result.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tables import identified
from matchcast.session import shared_dir

LINE_SCHEMA = "high bigint, low bigint, doc_id bigint, text_hash bigint, n_lines int, positions array<int>"


def line_key(line: bytes) -> bytes:
    """The line as compared: A-Z in lower case, no surrounding white space."""
    return line.lower().strip()  # of bytes, both touch ASCII characters only


def _code_points(text: bytes) -> int:
    return len(text) if text.isascii() else sum((b & 0xC0) != 0x80 for b in text)


def _keyed_lines(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for doc, text_hash, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found: dict[bytes, list[int]] = {}
                lines = text.split(b"\n")
                for i, line in enumerate(lines):
                    key = line_key(line)
                    if len(key) >= min_length and _code_points(key) >= min_length:
                        found.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(i)
                for key, positions in found.items():
                    for column, value in zip(out, (*struct.unpack("<qq", key), doc, text_hash,
                                                   len(lines), positions)):
                        column.append(value)
            types = [pa.int64()] * 4 + [pa.int32(), pa.list_(pa.int32())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, types)],
                                  names=["high", "low", "doc_id", "text_hash", "n_lines", "positions"])
    return run


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows without repeats of the same line key, id and text."""
    last = None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("high", "low", "doc_id", "text_hash"))))
        fresh = [row != before for row, before in zip(rows, [last, *rows])]
        last = rows[-1] if rows else last
        yield batch.filter(pa.array(fresh, pa.bool_()))


def _neighbours(rows: list, reach: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each partition, the `reach` keys that precede it and those that follow it."""
    keys = np.array([(r.high, r.low) for r in rows], np.int64).reshape(-1, 2)
    parts = np.array([r.part for r in rows])
    found = {}
    for part in dict.fromkeys(parts.tolist()):
        start, end = np.searchsorted(parts, [part, part + 1])
        found[part] = keys[max(0, start - reach):start], keys[end:end + reach]
    return found


def _border_rows(reach: int):
    """The first and last `reach` keys of each partition, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, part, seen = [], [], None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part")[0].as_py()
            keys = list(zip(batch.column("high").to_pylist(), batch.column("low").to_pylist()))
            first += keys[: max(0, reach - len(first))]
            last = (last + keys)[-reach:]
            seen += len(keys)
        if seen:
            # A short partition is named whole, once.
            rows = first + last[-min(reach, seen - len(first)):] if seen > reach else first
            yield pa.record_batch([pa.array([part] * len(rows), pa.int32()),
                                   pa.array(range(len(rows)), pa.int32()),
                                   pa.array([r[0] for r in rows], pa.int64()),
                                   pa.array([r[1] for r in rows], pa.int64())],
                                  names=["part", "place", "high", "low"])
    return run


def _repeats(borders: dict[int, tuple[list, list]], min_documents: int):
    """Rows whose line stays in a later document and is common enough to go here."""
    reach = min_documents - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held, after = None, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            if before is None:
                before, after = borders[batch.column("part")[0].as_py()]
            table = pa.concat_batches([held, batch]) if held is not None else batch
            if table.num_rows <= reach:
                held = table
                continue
            done = table.num_rows - reach  # the last rows wait for their successors
            keys = _keys(table)
            yield _chosen(table.slice(0, done), before, keys[:done], keys[done:], min_documents)
            before = np.concatenate([before, keys[:done]])[-reach:]
            held = table.slice(done)
        if held is not None:
            yield _chosen(held, before, _keys(held), after, min_documents)
    return run


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column("high").to_numpy(zero_copy_only=False),
                     batch.column("low").to_numpy(zero_copy_only=False)], axis=1)


def _chosen(rows: pa.RecordBatch, before: np.ndarray, keys: np.ndarray, after: np.ndarray,
            min_documents: int) -> pa.RecordBatch:
    around = np.concatenate([before, keys, after])
    at = len(before) + np.arange(len(keys))
    equal = np.append(False, (around[1:] == around[:-1]).all(axis=1))  # to the predecessor
    run_start = np.maximum.accumulate(np.where(equal, 0, np.arange(len(around))))
    run_length = np.bincount(run_start, minlength=len(around))[run_start]
    repeated = equal[at] & (run_length[at] >= min_documents)
    return rows.select(["doc_id", "text_hash", "n_lines", "positions"]).filter(pa.array(repeated))


def _pack(n_lines, positions):
    kept = np.ones(n_lines, bool)
    kept[positions] = False
    return zlib.compress(np.packbits(kept).tobytes())


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Per document that loses lines: doc_id, text_hash, n_lines, kept (compressed bitmap).

    Bit i (from the highest bit of the first byte) tells whether line i stays.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    shared_dir(docs.sparkSession)
    order = ["high", "low", F.col("doc_id").desc_nulls_last(), "text_hash"]
    lines = (identified(docs, id_col, text_col)
             .select("doc_id", "text_hash", F.col("text").cast("binary"))
             .mapInArrow(_keyed_lines(min_length), LINE_SCHEMA)
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_without_copies, LINE_SCHEMA)
             .withColumn("part", F.spark_partition_id())
             .checkpoint())
    reach = min_documents - 1
    rows = lines.select("part", "high", "low").mapInArrow(
        _border_rows(reach), "part int, place int, high bigint, low bigint").collect()
    borders = _neighbours(sorted(rows), reach)
    dropped = lines.mapInArrow(
        _repeats(borders, min_documents),
        "doc_id bigint, text_hash bigint, n_lines int, positions array<int>")

    @F.pandas_udf("binary")
    def bitmap(n_lines: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([_pack(n, p) for n, p in zip(n_lines, positions)], dtype=object)

    # The positions of one document: never more than its lines.
    return dropped.groupBy("doc_id", "text_hash").agg(
        F.max("n_lines").alias("n_lines"),
        F.flatten(F.collect_list("positions")).alias("positions")).select(
        "doc_id", "text_hash", "n_lines", bitmap("n_lines", "positions").alias("kept"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """`docs` with the text's kept lines, n_lines (before) and n_dropped.

    The two counts take the place of columns of the same names.
    """
    dropped = keep_bitmaps(docs, id_col, text_col, min_length, min_documents).select(
        F.col("doc_id").alias("_line_id"), F.col("text_hash").alias("_line_hash"), F.col("kept").alias("_line_bitmap"))

    @F.pandas_udf("text binary, n_lines bigint, n_dropped bigint")
    def apply(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(_kept_lines, texts, bitmaps)), columns=["text", "n_lines", "n_dropped"])

    text = F.coalesce(text_col, F.lit(""))
    own = F.col(id_col).cast("bigint").eqNullSafe(F.col("_line_id")) & (F.xxhash64(text) == F.col("_line_hash"))
    result = docs.join(dropped, own, "left").withColumn("_lines", apply(text.cast("binary"), "_line_bitmap"))
    return result.withColumns({
        text_col: F.col("_lines.text").cast("string"), "n_lines": F.col("_lines.n_lines"),
        "n_dropped": F.col("_lines.n_dropped")}).drop("_lines", "_line_id", "_line_hash", "_line_bitmap")


def _kept_lines(text: bytes, bitmap: bytes | None) -> tuple[bytes, int, int]:
    n_lines = text.count(b"\n") + 1
    if bitmap is None:
        return text, n_lines, 0
    kept = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines)
    return b"\n".join(compress(text.split(b"\n"), kept)), n_lines, n_lines - int(kept.sum())
