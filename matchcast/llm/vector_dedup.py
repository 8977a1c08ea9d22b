"""Near-duplicate vectors: exact cosine links by tiled comparison in PCA order.

Vectors with the same label are linked when their cosine reaches the threshold, in
double precision. Equal vectors are merged first and counted. The rest are turned into
the axes of a principal component analysis over all rows, so that a few leading
dimensions hold most of any dot product, and dealt into tiles of bounded size along the
first axis. For a pair of tiles a task adds up the leading dimensions, bounds the rest
by the product of the vectors' remaining norms, and goes on only with pairs that can still
reach the threshold. Pairs of tiles that lie too far apart on the first axis never meet.

Tasks return a count for each vector and as many links as connect its groups, never all
pairs. Vectors that are null, zero, or hold null or non-finite components, and vectors
without a label, are linked with nothing. Vectors of different lengths are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.components import components
from matchcast.llm.tables import written

TILE = 1500
STEPS = (8, 16, 32)  # dimensions after which hopeless pairs are given up


def _unit_rows(column) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column).astype(np.float64)
    return rows / np.linalg.norm(rows / np.abs(rows).max(axis=1, keepdims=True), axis=1, keepdims=True) \
        / np.abs(rows).max(axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the principal axes of all unit vectors, strongest first.

    Each task sums its outer products; what is collected has the size of the axes.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size in set(batch.column("size").to_pylist()):
                rows = _unit_rows(batch.filter(pa.array(batch.column("size").to_numpy() == size)).column("vector"))
                sums[size] = sums.get(size, 0) + rows.T @ rows
        for size, total in sums.items():
            yield pa.record_batch([pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()),
                                   pa.array(total.tolist(), pa.list_(pa.float64()))], names=["size", "row", "products"])

    parts = vectors.select("size", "vector").mapInArrow(moments, "size int, row int, products array<double>")
    cells = parts.select("size", "row", F.posexplode("products").alias("column", "value"))
    found: dict[int, np.ndarray] = {}
    for r in cells.groupBy("size", "row", "column").agg(F.sum("value").alias("value")).collect():
        found.setdefault(r.size, np.zeros((r.size, r.size)))[r.row, r.column] = r.value
    return {size: np.linalg.eigh((m + m.T) / 2)[1][:, ::-1] for size, m in found.items()}


def near_pairs(left: np.ndarray, right: np.ndarray, turned_left: np.ndarray, turned_right: np.ndarray,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors whose dot product reaches the threshold."""
    size, done = left.shape[1], 0
    first = min(STEPS[0], size)
    partial = turned_left[:, :first] @ turned_right[:, :first].T
    rest = np.outer(*(np.sqrt(np.maximum(0, (t[:, first:] ** 2).sum(axis=1))) for t in (turned_left, turned_right)))
    a, b = np.nonzero(partial + rest >= threshold - 1e-9)
    if len(a) > partial.size // 8:  # too many for gathering rows: multiply in full
        a, b = np.nonzero(left @ right.T >= threshold - 1e-9)
    else:
        done, sums = first, partial[a, b]
        for upto in (s for s in STEPS[1:] if s < size):
            sums = sums + np.einsum("ij,ij->i", turned_left[a, done:upto], turned_right[b, done:upto])
            rest = np.linalg.norm(turned_left[:, upto:], axis=1)[a] * np.linalg.norm(turned_right[:, upto:], axis=1)[b]
            able = sums + rest >= threshold - 1e-9
            a, b, sums, done = a[able], b[able], sums[able], upto
    exact = np.concatenate([np.einsum("ij,ij->i", left[a[i:i + 100_000]], right[b[i:i + 100_000]])
                            for i in range(0, len(a), 100_000)] or [np.empty(0)])
    return a[exact >= threshold], b[exact >= threshold]


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links to keep everything connected that they connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (u := root(x)) != (v := root(y)):
            parent[max(u, v)] = min(u, v)
            kept.append((x, y))
    return kept


def vector_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """Every row's vec_id, n_links (other vectors linked directly), component_id and kept."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.filter("vec_id is not null and label is not null").filter(
        sound & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))
    groups = usable.groupBy("label", "vector", "size").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = written(groups, "distinct_vectors")
    axes = distinct.sparkSession.sparkContext.broadcast(principal_axes(distinct))

    @F.pandas_udf("double")
    def leading(vector: pd.Series) -> pd.Series:
        return pd.Series([float(_unit_rows([v])[0] @ axes.value[len(v)][:, 0]) for v in vector], dtype=float)

    # Tiles of similar position on the first axis: equal slices of its range, split by hash when full.
    placed = written(distinct.withColumn("lead", leading("vector")).withColumn(
        "slice", F.floor(F.col("lead") * 8).cast("int")), "placed_vectors")
    tiles = placed.groupBy("label", "size", "slice").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("parts"), F.min("lead").alias("low"), F.max("lead").alias("high"))
    tiles = written(tiles.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                    .withColumn("tile", F.struct("slice", "part")), "tiles")
    # Unit vectors with this cosine are at most `reach` apart on any axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    a, b = tiles.alias("a"), tiles.alias("b")
    meeting = a.join(b, F.expr("a.label = b.label and a.size = b.size and a.tile <= b.tile") & (
        F.greatest("a.low", "b.low") - F.least("a.high", "b.high") <= reach)).select(
        "a.label", "a.size", F.col("a.tile").alias("first"), F.col("b.tile").alias("second"))
    dealt = placed.join(tiles.select("label", "size", "slice", "parts").distinct(), ["label", "size", "slice"]).withColumn(
        "tile", F.struct("slice", F.pmod(F.xxhash64("first_id"), "parts").cast("int").alias("part")))
    row = ["first_id", "copies", "vector"]
    one = dealt.join(meeting.withColumn("tile", F.col("first")), ["label", "size", "tile"]).select(
        "label", "first", "second", F.lit(0).alias("side"), *row)
    two = dealt.join(meeting.filter("first != second").withColumn("tile", F.col("second")), ["label", "size", "tile"]).select(
        "label", "first", "second", F.lit(1).alias("side"), *row)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids, copies = tile["first_id"].to_numpy(), tile["copies"].to_numpy()
        units = _unit_rows(tile["vector"])
        turned = units @ axes.value[units.shape[1]]
        left = np.flatnonzero(tile["side"].to_numpy() == 0)
        right = np.flatnonzero(tile["side"].to_numpy() == 1)
        inside = not len(right) and tile["first"].iloc[0] == tile["second"].iloc[0]
        right = left if inside else right
        if not len(left) or not len(right):
            return pd.DataFrame({"vec_id": [], "other": [], "n": []}).astype("int64")
        a, b = near_pairs(units[left], units[right], turned[left], turned[right], threshold)
        a, b = left[a], right[b]
        if inside:
            a, b = a[a < b], b[a < b]
        counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(counts)
        tree = np.array(_forest(a, b), int).reshape(-1, 2)
        return pd.DataFrame({"vec_id": np.concatenate([ids[linked], ids[tree[:, 0]]]),
                             "other": np.concatenate([ids[linked], ids[tree[:, 1]]]),
                             "n": np.concatenate([counts[linked], np.zeros(len(tree))]).astype("int64")})

    found = written(one.union(two).groupBy("label", "first", "second").applyInPandas(
        compare, "vec_id bigint, other bigint, n bigint"), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n")).toDF("first_id", "n")
    groups = components(found.filter("vec_id != other").select("vec_id", "other"))
    classes = distinct.join(counts, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    members = usable.select("vec_id", "label", "vector").join(classes, ["label", "vector"]).select(
        "vec_id", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound
                                    & F.exists("vector", lambda x: x != 0), F.lit(False)))
    return members.union(alone.select("vec_id", F.lit(0).cast("bigint"), "vec_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
