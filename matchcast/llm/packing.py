"""Packing documents into token sequences of a fixed size.

Each partition packs its documents as they come, with a bounded number of open windows. A
document goes whole into the window that it fills best. If it fits none, the fullest window is
filled up with its first tokens and closed, and the rest is placed in the same way; documents
longer than a window first give whole windows. The windows still open at a partition's end
are dealt to merging tasks of bounded size, which lay their pieces end to end. What remains
there is cut into sequences whose lengths are powers of two. So no sequence needs padding, and
each sequence cuts at most one document.

The tokenizer must lower-case texts, drop white space and keep letters apart from punctuation.
So every word is encoded once and then taken from a cache that the worker keeps, bounded in
bytes. Words over 64 bytes (texts without spaces) are not kept.

A null or empty text has the end token alone. Rows with equal ids or texts are packed as
documents of their own. Other columns are ignored. Packed partitions are written to the
shared folder before merging, so a lost executor never changes a sequence.
"""

from __future__ import annotations

import math
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tables import written

WIDTH = 4  # bytes of an id
LONGEST_KEPT = 64
# A single mark behind a letter is a pre-token of its own; set apart, it leaves fewer different words.
MARK = re.compile(rb"[.,;:!?](?<=[A-Za-z].)(?=[ \n])")
WESTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level tokenizers write bytes as characters: printable ones as they are, the rest from U+0100 on.
HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(HIDDEN)}
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordIds(dict):
    """Token ids of words, both as bytes; ids are little-endian and unsigned.

    Recent words are kept in two generations; the older one goes when the younger is full.
    """

    def __init__(self, tokenizer_json: str, most_bytes: int = 192 << 20) -> None:
        super().__init__()
        self.tokenizer_json, self.most_bytes = tokenizer_json, most_bytes
        self.used, self.older, self.tokenizer = 0, {}, None

    def __reduce__(self):
        return WordIds, (self.tokenizer_json, self.most_bytes)

    def _encode(self, word: bytes) -> bytes:
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
        text = word.decode()
        # Letters alone are one pre-token, of which only the merges are left to do.
        if word.isalpha():
            ids = [token.id for token in self.tokenizer.model.tokenize(text.lower())]
        elif WESTERN.fullmatch(text):
            characters = text.lower().encode().decode("latin-1").translate(CHARACTERS)
            ids = [token.id for token in self.tokenizer.model.tokenize(characters)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, MARK.sub(rb" \g<0>", text).split()))

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= LONGEST_KEPT:
            self.used += len(word) + len(ids) + 150  # and the two objects
            if self.used > self.most_bytes // 2:
                self.older, self.used = dict(self), 0
                self.clear()
            self[word] = ids
        return ids


class Windows:
    """Open windows of `size` tokens, at most `most` at a time.

    A piece is (doc_id, start, ids, doc_tokens). Closed windows are lists of pieces.
    """

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.free: list[tuple[int, int]] = []  # free tokens and number of each open window, in order
        self.pieces: dict[int, list] = {}
        self.opened = 0

    def _put(self, at: int, piece: tuple) -> Iterator[list]:
        free, number = self.free.pop(at)
        self.pieces[number].append(piece)
        free -= len(piece[2]) // WIDTH
        if free:
            insort(self.free, (free, number))
        else:
            yield self.pieces.pop(number)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list]:
        """Place a document; yields the windows that it closes."""
        start, total = 0, len(ids) // WIDTH
        while start < total:
            left = total - start
            if left >= self.size:
                yield [(doc_id, start, ids[start * WIDTH:(start + self.size) * WIDTH], total)]
                start += self.size
                continue
            at = bisect_left(self.free, (left,))  # the least room that is enough
            if at == len(self.free) < self.most:
                self.free.append((self.size, self.opened))
                self.pieces[self.opened] = []
                self.opened += 1
            elif at == len(self.free):
                at = 0  # the fullest
            end = min(total, start + self.free[at][0])
            yield from self._put(at, (doc_id, start, ids[start * WIDTH:end * WIDTH], total))
            start = end


def _rows(sequences: Iterator[tuple[int | None, list]], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Batches of pieces with their sequence's id and their place in it."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    found: list[tuple] = []
    for number, pieces in sequences:
        offset = 0
        for doc_id, start, ids, total in pieces:
            found.append((doc_id, start, len(ids) // WIDTH, ids, total, number, offset))
            offset += len(ids) // WIDTH
        if len(found) >= rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
            found = []
    if found:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def _merged(pieces: list[tuple], size: int) -> Iterator[list]:
    """Pieces end to end in sequences of `size`, then of the powers of two that the rest is made of."""
    tokens = sum(len(piece[2]) // WIDTH for piece in pieces)
    rest = tokens % size
    room = [size] * (tokens // size) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    sequence, free, nth = [], room[0] if room else 0, 0
    for doc_id, start, ids, total in pieces:
        while ids:
            part, ids = ids[:free * WIDTH], ids[free * WIDTH:]
            sequence.append((doc_id, start, part, total))
            start += len(part) // WIDTH
            free -= len(part) // WIDTH
            if not free:
                yield sequence
                nth += 1
                sequence, free = [], room[nth] if nth < len(room) else 0


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 4096, end_id: int = 2, open_windows: int = 64,
                   merge_tokens: int = 1 << 22) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: doc_id, start (tokens of the document before it), length, ids (binary, unsigned
    little-endian 32-bit), doc_tokens (with the end token), sequence_id, offset (in the sequence).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordIds(file.read()))
    end = end_id.to_bytes(WIDTH, "little")

    def numbered(sequences: Iterator[list], merged: int) -> Iterator[tuple[int, list]]:
        first = TaskContext.get().partitionId() << 32
        return (((first + n) * 2 + merged, pieces) for n, pieces in enumerate(sequences))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = shared.value, Windows(size, open_windows)

        def closed() -> Iterator[list]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = words.of(text.as_py() or b"") + end
                    yield from windows.add(doc_id, ids)

        yield from _rows(numbered(closed(), 0))
        yield from _rows((None, pieces) for pieces in windows.pieces.values())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = "doc_id", "start", "ids", "doc_tokens"
        pieces = [row for b in batches for row in zip(*(b.column(name).to_pylist() for name in columns))]
        yield from _rows(numbered(_merged(pieces, size), 1))

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    packed = written(texts.mapInArrow(pack, PIECES), "packed")
    open_ones = packed.filter("sequence_id is null")
    tasks = math.ceil((open_ones.agg(F.sum("length")).first()[0] or 0) / merge_tokens)
    whole = packed.filter("sequence_id is not null")
    if not tasks:
        return whole
    dealt = open_ones.repartition(tasks, F.xxhash64("doc_id", "start", "ids"))
    return whole.union(dealt.sortWithinPartitions("doc_id", "start", "ids").mapInArrow(merge, PIECES))
