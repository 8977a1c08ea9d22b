"""Token counts of a byte-level BPE tokenizer, with the texts read once per pass.

Byte-level BPE never merges across pre-tokens, so a text has as many tokens as its
pre-tokens have together. Pre-tokens follow a steep frequency law, which gives two
tiers of lookup inside the map tasks; no pre-token is ever shuffled:

1. A first pass over all texts counts pre-tokens within each task and reports the
   task's most frequent ones; the `frequent` most frequent overall form a table from
   a 64-bit code to the number of tokens, sent to all workers as two flat arrays.
2. The counting pass takes lengths from that table and encodes the rest with the
   tokenizer, remembering them in a bounded cache that the worker keeps between tasks.

The table only saves work: a pre-token gets the same length from either tier. Null and
empty texts have no tokens. The tokenizer's special strings count as one token each,
as in the library's own encoding. Texts of any length are counted whole, and every row gets
its own count, repeated ids too.

Unicode gains letters and digits every year, and the tokenizer may know fewer of them than the
pattern here. A text that holds one from after Unicode 3.2 is encoded by the tokenizer as a whole.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tables import identified

# The byte-level pre-tokenizer's split pattern.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


LONG = 100  # characters; longer pre-tokens are neither frequent nor worth remembering


def newer_letters() -> np.ndarray:
    """For each code point, whether it is no part of Unicode 3.2 and may be a letter or digit now."""
    old, new = unicodedata.ucd_3_2_0.category, unicodedata.category
    newer = np.zeros(0x110000, bool)
    # All letters and digits lie in the first four planes of 65,536 code points.
    newer[:0x40000] = [old(c) == "Cn" and (new(c) == "Cn" or new(c)[0] in "LN") for c in map(chr, range(0x40000))]
    return newer


def code(pre_token: str) -> int:
    return int.from_bytes(hashlib.blake2b(pre_token.encode(), digest_size=8).digest(), "little")


class Lengths(dict):
    """Token counts by pre-token: from the shared table, else from the tokenizer."""

    def __init__(self, tokenizer_json: str, codes: np.ndarray, counts: np.ndarray, most: int = 1_000_000) -> None:
        super().__init__()
        self.tokenizer_json, self.codes, self.counts, self.most = tokenizer_json, codes, counts, most
        self._loaded = None

    def __reduce__(self):
        return Lengths, (self.tokenizer_json, self.codes, self.counts, self.most)

    def tools(self):
        """The tokenizer, the pre-token finder and the splitter at special strings."""
        if self._loaded is None:
            import regex
            from tokenizers import Tokenizer

            special = [t["content"] for t in json.loads(self.tokenizer_json)["added_tokens"]]
            self._newer = newer_letters()
            self._loaded = (Tokenizer.from_str(self.tokenizer_json), regex.compile(PRE_TOKEN).findall,
                            regex.compile("|".join(map(regex.escape, special)) or r"(?!)").split)
        return self._loaded

    def __missing__(self, pre_token: str) -> int:
        if len(pre_token) > LONG:
            return len(self.tools()[0].encode(pre_token, add_special_tokens=False).ids)
        if len(self) >= self.most:
            self.clear()
        wanted = np.uint64(code(pre_token))
        at = int(np.searchsorted(self.codes, wanted))
        if at < len(self.codes) and self.codes[at] == wanted:
            length = int(self.counts[at])
        else:
            length = len(self.tools()[0].encode(pre_token, add_special_tokens=False).ids)
        self[pre_token] = length
        return length

    def parts(self, text: str) -> list[list[str]]:
        """Pre-tokens of the stretches between special strings."""
        _, find, split = self.tools()
        return [find(stretch) for stretch in split(text)]

    def count(self, text: str) -> int:
        tokenizer = self.tools()[0]
        if not text.isascii() and self._newer[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.parts(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, part)) for part in parts)


def _frequent(texts: DataFrame, shared, size: int) -> list:
    """The most frequent pre-tokens of all texts with their token counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, counts = shared.value, Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for part in lengths.parts(text):
                    counts.update(part if max(map(len, part), default=0) <= LONG else [t for t in part if len(t) <= LONG])
            if len(counts) > 50 * size:  # rare ones leave; they only miss the first tier
                counts = Counter(dict(counts.most_common(10 * size)))
        top = counts.most_common(size)
        yield pa.record_batch([pa.array([t for t, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                              names=["pre_token", "n"])

    found = texts.select("text").mapInArrow(run, "pre_token string, n bigint")
    return found.groupBy("pre_token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pre_token").limit(size).collect()


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512, frequent: int = 20_000) -> DataFrame:
    """Every row's doc_id, n_bytes, n_tokens and over_limit (more tokens than `limit`)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    context = docs.sparkSession.sparkContext
    texts = identified(docs, id_col, text_col).select("doc_id", "text")
    empty = Lengths(tokenizer_json, np.empty(0, np.uint64), np.empty(0, np.int32))
    table = sorted((code(r.pre_token), empty[r.pre_token])
                   for r in _frequent(texts, context.broadcast(empty), frequent))
    codes, counts = (np.array([row[i] for row in table], kind) for i, kind in ((0, np.uint64), (1, np.int32)))
    shared = context.broadcast(Lengths(tokenizer_json, codes, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = shared.value
        for batch in batches:
            n_tokens = [lengths.count(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    return texts.withColumn("n_bytes", F.octet_length("text").cast("bigint")).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)
