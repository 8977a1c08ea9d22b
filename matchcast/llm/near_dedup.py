"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct shingles of `words` words (A-Z in lower
case). Documents whose sets have a Jaccard similarity of at least `percent` are
linked; linked documents form groups, named by their smallest id.

1. Each document gets the minima of `BANDS * ROWS` hash functions over its
   shingles. Runs of ROWS minima make its band keys; of every minimum the two
   lowest bits are packed into a signature.
2. Documents with equal sets are one document from here on.
3. In each band, documents with equal keys are candidates. A round compares
   each of them with one leader of its bucket only, so a bucket of any size
   yields no more pairs than members. Agreeing signature bits, corrected for
   chance collisions, rule out most false candidates; the full sets then decide.
   Rounds with other leaders follow while large buckets hold several groups.
4. What is still apart is compared in full: by tiles of bounded size, only
   between different groups of a bucket, signatures first. No candidate is left
   out, and members of one group never meet again.

A pair at the threshold shares no band with probability
(1 - 0.8**ROWS)**BANDS, under one in a million.

Null and white-space texts have no shingles and are linked with nothing. A text of
fewer than `words` words is one shingle. Rows that share an id are one node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.components import components
from matchcast.llm.tables import identified, written

ROWS = 5
BANDS = 38
BITS = 2
TILE = 1024
SMALL = 64
# Signature estimates may fall this far below the true similarity (about five
# standard deviations at 190 minima) and still pass on to the exact comparison.
MARGIN = 0.18

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """64-bit codes of words, computed once per task; emptied when very large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return code


def shingle_codes(text: bytes, words: int, codes: WordCodes) -> np.ndarray:
    """Sorted distinct 64-bit codes of the text's shingles."""
    found = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(codes.__getitem__, found), np.uint64, len(found))
    size = min(words, len(each))
    mixed = np.full(len(each) - size + 1, np.uint64(size))
    for i in range(size):
        mixed = (mixed ^ each[i:len(each) - size + 1 + i]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**31, ROWS * BANDS, np.uint32) * np.uint32(2) + np.uint32(1)


def minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(low), 1024):  # blocks that stay in the processor's cache
        block = multipliers[:, None] * low[None, start:start + 1024]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def pack(least: np.ndarray) -> np.ndarray:
    """Low bits of the minima, 32 to a 64-bit number, the last one filled up with zeros."""
    per_word = 64 // BITS
    low = np.zeros(-(-len(least) // per_word) * per_word, np.uint64)
    # The lowest bits of a product by an odd number repeat those of the shingle; mix first.
    low[:len(least)] = (least ^ (least >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)
    shifts = np.arange(per_word, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(low.reshape(-1, per_word) << shifts, axis=1)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, multipliers = WordCodes(), _multipliers()
        for batch in batches:
            sizes, sets, keys, signatures = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_codes(text, words, codes)
                sizes.append(len(shingles))
                if not len(shingles):
                    for column in (sets, keys, signatures):
                        column.append(None)
                    continue
                least = minima(shingles, multipliers)
                bands = least.reshape(BANDS, ROWS)
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append([int.from_bytes(hashlib.blake2b(bands[i].tobytes() + bytes([i]), digest_size=8)
                                            .digest(), "little", signed=True) for i in range(BANDS)])
                signatures.append(pack(least).view(np.int64))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_code", "bands", "signature"])
    return run


def estimated(a: Column, b: Column) -> Column:
    """Jaccard similarity from two signatures, corrected for chance agreement."""
    ones = F.lit(0x5555555555555555)

    def differing(x: Column, y: Column) -> Column:
        other = x.bitwiseXOR(y)
        return F.bit_count(other.bitwiseOR(F.shiftrightunsigned(other, 1)).bitwiseAND(ones))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / 2**BITS
    return (1 - unequal / (ROWS * BANDS) - chance) / (1 - chance)


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            sets = [shingle_codes(t, words, codes).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                  names=["doc_id", "shingles"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * shared >= percent * (F.size("left") + F.size("right") - shared))
            .select("a", "b"))


def _apart(percent: int) -> Column:
    """Whether rows a and b of a bucket are in different groups and may be similar."""
    return F.when(F.col("a.component") == F.col("b.component"), False).otherwise(
        estimated(F.col("a.signature"), F.col("b.signature")) >= percent / 100 - MARGIN)


def _remaining_links(members: DataFrame, documents: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links within buckets between members of different groups.

    Candidates of small buckets are listed and confirmed. The rows of larger ones bring
    their shingles along and are compared inside the join, so that only links leave it,
    each pair once: in the first band it shares. They are dealt into tiles of about TILE
    rows; each pair of tiles is a join key of its own, so no key holds more than two.
    Of a document's bands only those of large buckets come along: two rows share no others there.
    Rows are dealt by join key before the join: as keys are bounded, no partition needs splitting,
    which would copy rows once more and leave a few shuffle files for each of thousands of parts.
    """
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    sized = written(members.join(sizes, "band").join(documents.select("doc_id", "signature"), "doc_id"),
                    "sized_buckets")
    row = F.struct("doc_id", "component", "signature")
    small = sized.filter(F.col("size") <= SMALL)
    pairs = small.select("band", row.alias("a")).join(small.select("band", row.alias("b")), "band").filter(
        F.col("a.doc_id") < F.col("b.doc_id")).filter(_apart(percent)).select("a.doc_id", "b.doc_id").toDF("a", "b")

    tiles = F.ceil(F.col("size") / TILE).cast("int")
    large = sized.filter(F.col("size") > SMALL)
    shared_bands = large.groupBy("doc_id").agg(F.sort_array(F.collect_set("band")).alias("bands"))
    dealt = written(large.join(sets.join(shared_bands, "doc_id"), "doc_id").withColumn(
        "last", tiles - 1).withColumn("tile", F.pmod(F.xxhash64("doc_id"), tiles).cast("int")), "large_buckets")
    row = F.struct("doc_id", "component", "signature", "bands", "shingles")
    left = dealt.select("band", "tile", F.explode(F.sequence("tile", "last")).alias("other"), row.alias("a"))
    right = dealt.select("band", F.explode(F.sequence(F.lit(0), "tile")).alias("tile"),
                         F.col("tile").alias("other"), row.alias("b"))
    left, right = (side.repartition("band", "tile", "other") for side in (left, right))
    shared = F.size(F.array_intersect("a.shingles", "b.shingles"))
    both = F.size("a.shingles") + F.size("b.shingles") - shared
    new = (F.col("tile") != F.col("other")) | (F.col("a.doc_id") < F.col("b.doc_id"))
    similar = F.when(~new | ~_apart(percent), False).when(
        F.array_intersect("a.bands", "b.bands")[0] != F.col("band"), False).otherwise(100 * shared >= percent * both)
    # Near copies take little room in the written table and much in memory: never broadcast them.
    links = left.join(right.hint("merge"), ["band", "tile", "other"]).filter(similar).select("a.doc_id", "b.doc_id").toDF("a", "b")
    return links.union(_confirmed(written(pairs.distinct(), "pairs"), sets, percent))


def _leader_pairs(members: DataFrame, salt: int) -> DataFrame:
    """Each member of a bucket with the bucket's leader, if their groups differ.

    The salt changes which member comes first, and so leads, without a sort.
    """
    salted = F.col("doc_id").bitwiseXOR(F.lit(salt))
    leaders = members.groupBy("band").agg(F.min(salted).bitwiseXOR(F.lit(salt)).alias("leader"))
    pairs = members.join(leaders, "band").filter("doc_id != leader").select(
        F.col("leader").alias("a"), F.col("doc_id").alias("b"), F.col("component").alias("group_b")).distinct()
    groups = members.select(F.col("doc_id").alias("a"), F.col("component").alias("group_a")).distinct()
    return pairs.join(groups, "a").filter("group_a != group_b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _open_members(buckets: DataFrame, links: DataFrame | None) -> DataFrame:
    """Members, with their groups so far, of buckets that hold more than one group."""
    if links is None:
        members = buckets.withColumn("component", F.col("doc_id"))
    else:
        groups = components(links)
        members = buckets.join(groups, buckets["doc_id"] == groups["node"], "left").select(
            "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return written(members.join(mixed.filter("least != most").select("band"), "band"), "open_buckets")


def _comparisons(members: DataFrame) -> int:
    """Pairs of different groups within the buckets."""
    groups = members.groupBy("band", "component").agg(F.count("*").cast("double").alias("n"))
    pairs = groups.groupBy("band").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return int(pairs.agg(F.sum("pairs")).first()[0] or 0)


def _all_links(buckets: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar documents of the buckets into groups.

    Rounds with one leader for each bucket merge large families cheaply. They end when
    comparing everything that is still apart costs no more than a few
    comparisons a row, or when a round links hardly any pair; then everything is compared.
    """
    links, found = None, True
    salts = np.random.default_rng(11).integers(0, 2**62, 64)
    near = estimated(F.col("left"), F.col("right")) >= percent / 100 - MARGIN
    rows = buckets.count()
    for step in range(len(salts) + 1):
        members = _open_members(buckets, links)
        apart = _comparisons(members)
        if links is not None and (apart <= 2 * rows or not found or step == len(salts)):
            return links.union(_remaining_links(members, signatures, sets, percent))
        pairs = _leader_pairs(members, int(salts[step]) if step else 0)
        pairs = (pairs.join(signatures.select(F.col("doc_id").alias("a"), F.col("signature").alias("left")), "a")
                 .join(signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("right")), "b")
                 .filter(near).select("a", "b"))
        candidates = written(pairs, "pairs")
        fresh = written(_confirmed(candidates, sets, percent), "links")
        found = 100 * fresh.count() > candidates.count()
        links = fresh if links is None else links.union(fresh)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's doc_id, n_shingles, component_id (smallest id of its group) and kept."""
    texts = identified(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = written(texts.mapInArrow(
        _signatures(words), "doc_id bigint, n_shingles bigint, set_code binary, bands array<bigint>,"
                            " signature array<bigint>"), "signatures")
    linkable = signed.filter("doc_id is not null and n_shingles > 0")
    signed_row = F.min_by(F.struct("bands", "signature"), "doc_id")
    distinct = written(linkable.groupBy("set_code").agg(F.min("doc_id").alias("doc_id"), signed_row.alias("row"))
                       .select("set_code", "doc_id", "row.bands", "row.signature"), "distinct_sets")
    copies = linkable.select("doc_id", "set_code").join(
        distinct.select("set_code", F.col("doc_id").alias("first_id")), "set_code").filter("doc_id != first_id")

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    several = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1").select("band")
    buckets = written(banded.join(several, "band"), "buckets")
    sets = written(texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"])
                   .mapInArrow(_shingle_sets(words), "doc_id bigint, shingles array<bigint>"), "shingle_sets")
    links = _all_links(buckets, distinct, sets, percent)
    groups = components(links.union(copies.select("doc_id", "first_id")))
    return signed.join(groups, signed["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
