"""Mixing sources to target weights.

Sources, in code-point order with a missing source last, weigh 5, 2, 1 in turn and share
`share` times the words of all documents by weight. No source gives more than
`repeats` times its size; what it can't give goes to the others, by weight.

The words of each source, document after document, are packed into blocks of
`block_words` words. A source gives as many slots as its target holds blocks. Each slot
draws its output shard, which makes the source's counts over the shards one
multinomial draw with an exact total, and takes the block that a pseudorandom
permutation of the source's block numbers gives it; a source that is used more than once
goes through all its blocks before any comes again. The last slot takes only the
words still due. Slots and blocks meet in an equi-join on source and block number.

Positions come from hashes and sums, never from the order rows arrive in, so reruns agree.
A source of any size is spread over many lanes and blocks. Only DataFrame functions
run. A null text has no words. Rows that repeat id, source and text are one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.tables import WORD, identified, written

SPACE = r"[\x20\x09-\x0D]*"
WEIGHTS = (5, 2, 1)
LANE_WORDS = 2_000_000
CHUNK = 10_000
# Joins sums over pieces back to their document.
OWN = "doc_id <=> _id and text_hash = _hash and rank = _rank"
# Primes above any number of blocks, so each is a multiplier without a common factor.
MULTIPLIERS = (2305843009213693951, 1000000000000000003, 999999999999999989)


def _sources(sized: DataFrame, share: float, repeats: int) -> DataFrame:
    """Per source: rank, source_size and target (words)."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on.
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weights = F.array(*map(F.lit, WEIGHTS))
    ranked = ranked.withColumn("weight", F.get(weights, F.col("rank") % len(WEIGHTS)))
    # Sources fill up in the order of size to weight. The first one that can hold its
    # part of what the full ones leave sets the words for each unit of weight.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    due = share * F.sum("source_size").over(everything) - repeats * full
    filled = ranked.withColumn("unit", due / open_weight).withColumn("place", F.row_number().over(order))
    holds = F.when(F.col("unit") * F.col("weight") <= repeats * F.col("source_size"), F.col("place"))
    unit = F.min_by("unit", holds).over(everything)
    target = F.least(unit * F.col("weight"), (repeats * F.col("source_size")).cast("double"))
    return filled.select("source", "rank", "source_size", target.alias("target"))


def _placed(sized: DataFrame) -> DataFrame:
    """Each document's first word number within its source.

    Documents are dealt into lanes by hash; lanes and their documents are added up apart.
    """
    lanes = F.ceil(F.col("source_size") / LANE_WORDS)
    dealt = sized.withColumn("lane", F.when(lanes > 1, F.pmod(F.xxhash64("doc_id", "text_hash"), lanes)).otherwise(0))
    before = Window.partitionBy("rank").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("rank", "lane").agg(F.sum("size").alias("words")).select(
        "rank", "lane", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("lane_start"))
    inside = Window.partitionBy("rank", "lane").orderBy("doc_id", "text_hash").rowsBetween(
        Window.unboundedPreceding, -1)
    return dealt.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, ["rank", "lane"]).withColumn("first", F.col("lane_start") + F.col("within"))


def _permuted(slot: Column, blocks: Column) -> Column:
    """Block number of a slot; slot 0 takes the last block, the only one that may be short."""
    pick = F.pmod(F.xxhash64("rank", "epoch"), F.lit(len(MULTIPLIERS))).cast("int")
    factor = F.get(F.array(*[F.lit(m).cast("decimal(19,0)") for m in MULTIPLIERS]), pick)
    return ((factor % blocks.cast("decimal(18,0)") * slot.cast("decimal(18,0)") + blocks - 1)
            % blocks.cast("decimal(18,0)")).cast("bigint")


def _slots(sources: DataFrame, block_words: int, shard_words: int) -> DataFrame:
    """Every slot of the mix: rank, epoch, slot, shard, block and the words it takes."""
    size, due = F.col("source_size"), F.floor("target")
    blocks = F.ceil(size / block_words).cast("bigint")
    short = size - (blocks - 1) * block_words
    shards = max(1, math.ceil((sources.agg(F.sum("target")).first()[0] or 0) / shard_words))
    epochs = (sources.filter("source_size > 0 and target >= 1")
              .withColumn("blocks", blocks).withColumn("short", short)
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(due / size).cast("int") - 1)))
              .withColumn("due", F.least(size, due - F.col("epoch") * size)))
    slots = F.greatest(F.ceil((F.col("due") - F.col("short")) / block_words), F.lit(0)) + 1
    chunks = (epochs.withColumn("slots", slots.cast("bigint"))
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / CHUNK))))
              .repartition("rank", "epoch", "chunk"))
    last = F.least(F.col("slots"), (F.col("chunk") + 1) * CHUNK) - 1
    rows = chunks.withColumn("slot", F.explode(F.sequence(F.col("chunk") * CHUNK, last)))
    before = F.when(F.col("slot") == 0, 0).otherwise(F.col("short") + (F.col("slot") - 1) * block_words)
    return rows.select("rank", "epoch", "slot", _permuted(F.col("slot"), F.col("blocks")).alias("block"),
                       F.pmod(F.xxhash64("rank", "epoch", "slot"), F.lit(shards)).alias("shard"),
                       F.least(F.lit(block_words), F.col("due") - before).alias("takes"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                share: float = 1.5, repeats: int = 2, block_words: int = 512,
                shard_words: int = 50_000_000) -> tuple[DataFrame, DataFrame]:
    """The documents as sized, and the pieces of them that make up the mix.

    Documents: doc_id, text_hash, source, size, source_size, target.
    Pieces: shard, slot, epoch, doc_id, text_hash, rank (of the source), from_word, n_words.
    """
    rows = identified(docs, id_col, text_col, source=source_col)
    sizes = rows.select("doc_id", "text_hash", "source", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("size"))
    counted = written(sizes.groupBy("doc_id", "text_hash", "source").agg(F.max("size").alias("size")), "word_counts")
    sources = written(_sources(counted, share, repeats), "source_targets")
    sized = counted.join(sources, counted["source"].eqNullSafe(sources["source"])).select(
        counted["*"], "rank", "source_size", "target")

    begin, end = F.col("first"), F.col("first") + F.col("size")
    number = F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))
    parts = _placed(sized.filter("size > 0")).withColumn("block", F.explode(number))
    start = F.col("block") * block_words
    blocks = parts.select("rank", "block", "doc_id", "text_hash",
                          F.greatest(begin, start).alias("from"), F.least(end, start + block_words).alias("until"),
                          start.alias("start"), "first")
    taken = F.least(F.col("until"), F.col("start") + F.col("takes")) - F.col("from")
    pieces = _slots(sources, block_words, shard_words).join(blocks, ["rank", "block"]).select(
        "shard", "slot", "epoch", "doc_id", "text_hash", "rank", (F.col("from") - F.col("first")).alias("from_word"),
        taken.alias("n_words")).filter("n_words > 0")
    return sized, pieces


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken (words in the mix, with repeats)."""
    sized, pieces = mix_sources(docs, **options)
    sums = pieces.groupBy("doc_id", "text_hash", "rank").agg(F.sum("n_words")).toDF("_id", "_hash", "_rank", "taken")
    return sized.join(sums, F.expr(OWN), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The mix as documents, with the columns of `docs`.

    A document comes once for each pass of its source that takes any of it, with its whole
    text or, where a block border or the target cuts it, the words taken. Rows that repeat id,
    source and text are counted once but all come along.
    """
    sized, pieces = mix_sources(docs, id_col, text_col, source_col, **options)
    ranges = F.array_sort(F.collect_list(F.struct("from_word", "n_words")))  # at most a document's blocks
    copies = pieces.groupBy("doc_id", "text_hash", "rank", "epoch").agg(ranges, F.sum("n_words")).toDF(
        "_id", "_hash", "_rank", "_epoch", "ranges", "taken")
    copies = sized.join(copies, F.expr(OWN)).select(
        "_id", "_hash", F.col("source").alias("_source"), F.when(F.col("taken") < F.col("size"), F.col("ranges")).alias("_ranges"))
    words = F.regexp_extract_all(F.col(text_col), F.lit(f"{SPACE}{WORD}"), F.lit(0))
    cut = F.ltrim(F.array_join(F.flatten(F.transform("_ranges", lambda r: F.slice(
        words, r["from_word"].cast("int") + 1, r["n_words"].cast("int")))), ""))
    keys = (F.col(id_col).cast("bigint").eqNullSafe(F.col("_id"))
            & (F.xxhash64(F.coalesce(text_col, F.lit(""))) == F.col("_hash"))
            & F.col(source_col).cast("string").eqNullSafe(F.col("_source")))
    text = F.when(F.col("_ranges").isNull(), F.col(text_col)).otherwise(cut)
    return docs.join(copies, keys).withColumn(text_col, text).select(docs.columns)
