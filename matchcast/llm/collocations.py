"""Phrases whose words come together more often than their parts suggest.

Texts are lower-cased (A-Z) and split at punctuation and line ends into pieces, and those at
blanks into words. Phrases are counted level by level, one pass over the texts for each length:

1. Candidates of a level go into double-array tries over their bytes, each of bounded size
   and sent to all workers in turn.
2. Numpy walks the trie from all words of a block of text at once, byte by byte. Each walk that
   reaches the end of a phrase counts for it, and the tasks' counts are added up.
3. The same pass counts which words follow the phrases, by a 31-bit code of the word. Words can
   share a code, so these sums are never below the true ones: a phrase of the next
   level is a candidate if its first part is frequent, its last word is frequent and its
   sum is high enough. No frequent phrase is missed, and the next pass counts exactly.

Everything is per language; a null language is `und` and a null text is empty. Rows with
equal texts all count. Long texts are cut between pieces, so a worker holds a few megabytes
at a time unless a single piece is longer. Only phrases with at least `min_count`
occurrences leave the tasks' sums; on a larger corpus raise it, since each further trie
costs a pass over the texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.tables import written

BLOCK = 1 << 20  # bytes of text handled at once
EVENTS = 1 << 21  # followers gathered before equal ones are merged
ROWS = 1 << 16  # rows that leave a worker at once
TRIE_BYTES = 16 << 20  # bytes of the phrases in one trie
PIECE_END = rb"[.,;:!?\n-\r]"
BLANK, BREAK = 0x20, 0x0A
CODE_BITS = 31
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[0x09] = BLANK
LETTERS[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = BREAK


class Words(NamedTuple):
    """Words of a text, each followed by one blank: their bytes, starts, sizes and pieces."""

    text: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    pieces: np.ndarray


def split_words(data: bytes) -> Words:
    raw = LETTERS[np.frombuffer(data + b"\n", np.uint8)]
    inside = (raw != BLANK) & (raw != BREAK)
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # first byte of a word, then the one after it
    first, after = edges[::2], edges[1::2]
    pieces = np.cumsum(raw == BREAK, dtype=np.int32)[first]
    inside[after] = True
    raw[after] = BLANK
    sizes = after - first + 1
    return Words(raw[inside], np.cumsum(sizes) - sizes, sizes, pieces)


def word_codes(words: Words) -> np.ndarray:
    """A code of CODE_BITS bits for each word."""
    if not len(words.starts):
        return np.empty(0, np.int64)
    powers = np.cumprod(np.full(words.sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(words.text)) - np.repeat(words.starts, words.sizes)
    sums = np.add.reduceat((words.text + np.uint64(1)) * powers[place], words.starts)
    return (sums >> np.uint64(64 - CODE_BITS)).astype(np.int64)


class Trie:
    """Double-array trie: the child of state s by byte b is base[s] + b, if its check is s.

    States that end a key have no children; their base holds the key's number.
    """

    def __init__(self, keys: list[bytes]) -> None:
        """Keys must be sorted, distinct, and none the beginning of another."""
        text = np.frombuffer(b"".join(keys), np.uint8)
        sizes = np.fromiter(map(len, keys), np.int64, len(keys))
        offsets = np.cumsum(sizes) - sizes
        self.base, self.check = np.zeros(256, np.int32), np.full(256, -1, np.int32)
        self.check[0] = 0  # the root
        rows, states, depth = np.arange(len(keys)), np.zeros(len(keys), np.int64), 0
        while len(rows):
            letters = text[offsets[rows] + depth].astype(np.int64)
            new = np.diff(states, prepend=-1).astype(bool) | np.diff(letters, prepend=-1).astype(bool)
            slots = self._place(states[new], letters[new])
            states = slots[np.cumsum(new) - 1]
            depth += 1
            ended = sizes[rows] == depth
            self.base[states[ended]] = rows[ended]
            rows, states = rows[~ended], states[~ended]

    def _grow(self, more: int) -> int:
        """Append free slots, with room for one more byte behind them; returns the first."""
        size = len(self.base)
        self.base = np.append(self.base, np.zeros(more + 256, np.int32))
        self.check = np.append(self.check, np.full(more + 256, -1, np.int32))
        return size

    def _place(self, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Slots for children, given by parent and letter, one parent's after the other's."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(starts, append=len(parents))
        bases = np.empty(len(starts), np.int64)
        # Many children: a stretch of their own. Their gaps are filled by single children.
        many = np.flatnonzero(counts > 12)
        bases[many] = self._grow(256 * len(many)) + 256 * np.arange(len(many))
        self.check[np.repeat(bases[many], counts[many]) + letters[np.repeat(counts > 12, counts)]] = 0
        # A few: random places in a new stretch, until all of a parent's children find room.
        few = np.flatnonzero((counts > 1) & (counts <= 12))
        room = 4 * int(counts[few].sum()) + 256 * bool(len(few))
        first, rng = self._grow(room), np.random.default_rng(len(parents))
        while len(few):
            size = counts[few]
            begin = np.cumsum(size) - size
            child = np.arange(size.sum()) - np.repeat(begin, size) + np.repeat(starts[few], size)
            tried = rng.integers(first, first + room, len(few))
            slots = np.repeat(tried, size) + letters[child]
            free = self.check[slots] < 0
            claims = np.repeat(np.arange(len(few)), size)
            self.base[slots[free]] = claims[free]  # the last claim holds
            placed = np.logical_and.reduceat(free & (self.base[slots] == claims), begin)
            bases[few[placed]] = tried[placed]
            self.check[slots[np.repeat(placed, size)]] = 0
            few = few[~placed]
        # One: any free slot.
        one = np.flatnonzero(counts == 1)
        free = np.flatnonzero(self.check[256:-256] < 0)[:len(one)] + 256
        if len(free) < len(one):
            begin = self._grow(len(one) - len(free))
            free = np.append(free, np.arange(begin, begin + len(one) - len(free)))
        bases[one] = free - letters[starts[one]]
        slots = np.repeat(bases, counts) + letters
        self.base[slots] = 0
        self.check[slots] = parents
        self.base[parents[starts]] = bases
        return slots

    def state(self, text: bytes) -> int:
        """The state that a text leads to from the root, or -1."""
        at = 0
        for letter in text:
            before, at = at, int(self.base[at]) + letter
            if at >= len(self.check) or self.check[at] != before:
                return -1
        return at

    def find(self, words: Words, n: int, state: int) -> np.ndarray:
        """For each word, the number of the key that its n words from here on make, or -1."""
        found = np.full(len(words.starts), -1, np.int64)
        last = max(0, len(found) - n + 1)
        at = np.flatnonzero(words.pieces[:last] == words.pieces[n - 1:])
        place, end = words.starts[at], words.starts[at + n - 1] + words.sizes[at + n - 1]
        states = np.full(len(at), state, np.int32)
        while len(at):
            following = self.base[states] + words.text[place]
            alive = np.flatnonzero(self.check[following] == states)
            states, at, place, end = following[alive], at[alive], place[alive] + 1, end[alive]
            done = place == end
            if done.any():
                found[at[done]] = self.base[states[done]]
                states, at, place, end = (x[~done] for x in (states, at, place, end))
        return found


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about BLOCK bytes, cut where a piece ends."""
    begin, end_of_piece = 0, re.compile(PIECE_END)
    while len(text) - begin > BLOCK and (found := end_of_piece.search(text, begin + BLOCK)):
        yield text[begin:found.end()]
        begin = found.end()
    yield text[begin:]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The texts of a batch in blocks of one language."""
    groups: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        groups.setdefault(lang, []).append(text)
    for lang, texts in groups.items():
        block, size = [], 0
        for part in (p for text in texts for p in _parts(text)):
            block.append(part)
            size += len(part)
            if size >= BLOCK:
                yield lang, split_words(b"\n".join(block))
                block, size = [], 0
        if block:
            yield lang, split_words(b"\n".join(block))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in small ones, which the receiving side can hold for many tasks at a time."""
    return (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))


def _words(texts: DataFrame) -> DataFrame:
    """Columns lang, phrase (one word), code and n (occurrences) of all words."""
    def report(lang: str, counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        return pa.record_batch([pa.array([lang] * len(words)), pa.array(words, pa.binary()).cast(pa.string()),
                                pa.array(word_codes(split_words(b" ".join(words)))), pa.array(counts.values(), pa.int64())],
                               names=["lang", "phrase", "code", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, words in _blocks(batch):
                found = counts.setdefault(lang, Counter())
                found.update(words.text.tobytes().split(b" ")[:-1])
                if len(found) > 500_000:
                    yield from _slices(report(lang, counts.pop(lang)))
        for item in counts.items():
            yield from _slices(report(*item))

    return texts.mapInArrow(run, "lang string, phrase string, code bigint, n bigint").groupBy(
        "lang", "phrase", "code").agg(F.sum("n").alias("n"))


def _counted(texts: DataFrame, keys: list[bytes], n: int, min_count: int, last: bool) -> DataFrame:
    """Columns lang, phrase, code and n of phrases of n words, given as sorted keys.

    Without a code, n is the phrase's exact count. With one, it bounds the count of the phrase
    followed by a word of that code.
    """
    shared = texts.sparkSession.sparkContext.broadcast((Trie(keys), pa.array(keys, pa.binary())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, names = shared.value
        counts, codes, waiting = np.zeros(len(names), np.int64), [], 0
        for batch in batches:
            for lang, words in _blocks(batch):
                root = trie.state(lang.encode() + b"\n")
                if root < 0:
                    continue
                found = trie.find(words, n, root)
                counts += np.bincount(found[found >= 0], minlength=len(counts))
                if not last:
                    at = np.flatnonzero((found[:-n] >= 0) & (words.pieces[:-n] == words.pieces[n:]))
                    codes.append(found[at] << CODE_BITS | word_codes(words)[at + n])
                    waiting += len(at)
                if waiting > EVENTS:
                    yield from events(*np.unique(np.concatenate(codes), return_counts=True))
                    codes, waiting = [], 0
        if codes:
            yield from events(*np.unique(np.concatenate(codes), return_counts=True))
        used = np.flatnonzero(counts)
        yield from events(-1 - used, counts[used])

    def events(codes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        return _slices(pa.record_batch([pa.array(codes), pa.array(n)], names=["event", "n"]))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            event = batch.column("event").to_numpy()
            key = shared.value[1].take(pa.array(np.where(event < 0, -1 - event, event >> CODE_BITS)))
            code = pa.array(event & (1 << CODE_BITS) - 1, mask=event < 0)
            yield pa.record_batch([key, code, batch.column("n")], names=["key", "code", "n"])

    sums = texts.mapInArrow(run, "event bigint, n bigint").groupBy("event").agg(F.sum("n").alias("n"))
    found = sums.filter(F.col("n") >= min_count).mapInArrow(named, "key binary, code bigint, n bigint")
    found = found.withColumn("key", F.col("key").cast("string"))
    found = found.withColumn("phrase", F.substring_index("key", "\n", -1))
    lang = F.expr("left(key, length(key) - length(phrase) - 1)")
    return found.select(lang.alias("lang"), F.rtrim("phrase").alias("phrase"), "code", "n")


def count_phrases(texts: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `longest` words with min_count occurrences, and all words' counts.

    `texts` has the columns lang (string) and text (binary), neither null. Both results have
    the columns lang, phrase and n.
    """
    words = written(_words(texts), "word_counts")
    frequent = words.filter(F.col("n") >= min_count).drop("n")
    candidates, levels = frequent.select("lang", "phrase"), []
    for n in range(1, longest + 1):
        keyed = candidates.select(F.concat("lang", F.lit("\n"), "phrase", F.lit(" ")).cast("binary").alias("key"))
        size = keyed.agg(F.sum(F.length("key"))).first()[0] or 0
        tries = math.ceil(size / TRIE_BYTES)
        parts = []
        for i in range(tries):
            part = keyed.filter(F.pmod(F.xxhash64("key"), F.lit(tries)) == i).toArrow()
            keys = sorted(part.column("key").to_pylist())
            parts.append(written(_counted(texts, keys, n, min_count, n == longest), "phrase_counts"))
        if not parts:
            break
        level = reduce(DataFrame.union, parts)
        levels.append(level.filter("code is null").select("lang", "phrase", "n"))
        following = level.filter("code is not null").select("lang", F.col("phrase").alias("first"), "code")
        candidates = written(following.join(frequent, ["lang", "code"]).select(
            "lang", F.concat_ws(" ", "first", "phrase").alias("phrase")), "phrase_candidates")
    empty = words.filter("false").select("lang", "phrase", "n")
    return reduce(DataFrame.union, levels, empty), words.select("lang", "phrase", "n")


def _part(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3,
                 min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase with a occurrences, cut in two parts with l and r occurrences, scores
    floor(1,000,000 * a * a / (l * r)); its weakest cut counts. Phrases that lie inside a
    longer one with at least `covered` percent of their occurrences are left out. n is the
    number of words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    phrases, words = count_phrases(texts, longest, min_count)
    phrases = phrases.withColumn("words", F.split("phrase", " ", -1)).withColumn("size", F.size("words"))
    longer = phrases.filter("size > 1")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _part(F.col("words"), 1, F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counts = phrases.select("lang", "phrase", "n")
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(
        counts.toDF("lang", "right", "r"), ["lang", "right"])
    a, both = F.col("a").cast("decimal(16,0)"), F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), both)
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = longer.filter("size > 2").withColumn("m", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)))
    inner = inner.select("lang", _part(F.col("words"), F.col("at"), F.col("m")).alias("phrase"), "n")
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
