"""Encoding texts into the pieces of a SentencePiece BPE model, and back.

The encoder splits a text into marked words (a word with the marks that stand for
the spaces before it), sorts the distinct words of a batch and walks them in that
order, which visits their prefix tree depth-first. A forward table gives, for
every prefix of the current word, the last piece of that prefix's best encoding;
the next word keeps the table as far as its prefix is the same.

In a BPE encoding, cutting at a piece border leaves the encodings of both sides,
and pieces stand side by side exactly if merging the two alone keeps them apart. So
for each prefix only one last piece fits the entry before it, which takes the
place of the highest sum of scores that a unigram model would look for.

Null and empty texts give no pieces. Characters outside the vocabulary become
byte pieces. Texts of any length are encoded whole, and every row gets its own pieces,
repeated ids too. What a worker remembers is bounded in bytes, as a "word" of a language
without spaces can be a whole paragraph.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from math import inf
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tables import identified

MARK = "▁"  # stands for a space
BYTES_AT_ONCE = 1 << 20  # of texts encoded together; the more words, the longer the prefixes they share
# Bytes that a place in the table of words takes, and that a remembered pair of pieces takes.
ENTRY_BYTES, PAIR_BYTES = 100, 140


@dataclass
class Vocabulary:
    """Ids and merge ranks of the text pieces, the 256 byte pieces, and the bytes of every id."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    # By beginning of a piece: id and length of every piece that it ends with, longest first.
    endings: dict[str, tuple[tuple[int, int], ...]] = field(init=False)
    texts: list[str] = field(init=False)  # text pieces by id; the place behind all ids stands for no piece

    def __post_init__(self) -> None:
        pieces = {piece: (i, len(piece)) for piece, i in self.ids.items()}
        self.endings = {text: tuple(pieces[text[n:]] for n in range(len(text)) if text[n:] in pieces)
                        for text in {piece[:n] for piece in pieces for n in range(len(piece) + 1)}}
        self.texts = [""] * (len(self.surfaces) + 1)
        for piece, i in self.ids.items():
            self.texts[i] = piece
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("the model has pieces that span words")

    @classmethod
    def read(cls, model_file: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids, ranks, byte_ids, surfaces = {}, {}, [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids.append(i)
                surfaces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                surfaces.append(b"")
            else:
                ids[piece] = i
                ranks[piece] = -model.get_score(i)
                surfaces.append(piece.replace(MARK, " ").encode())
        return cls(ids, ranks, byte_ids, surfaces)


class PieceEncoder:
    """Encodes marked words; remembers those of earlier batches, in about `most_bytes`.

    A quarter of that is for `apart`, which tells whether two pieces stay apart. `known` maps a word to its ids as 32-bit numbers in a row.
    `merges` has the steps that build a piece from its characters, so that a new pair is judged without merging it anew.
    """

    def __init__(self, vocabulary: Vocabulary, most_bytes: int = 256 << 20) -> None:
        self.vocabulary = vocabulary
        self.most_bytes = most_bytes
        self.held = 0
        self.known: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}
        self.merges: dict[int, list[tuple[float, str, str]]] = {}
        self.none = len(vocabulary.surfaces)  # stands for a character outside the vocabulary, and for the start
        breaks = "" if any("\n" in piece for piece in vocabulary.ids) else r"\n"
        self.word = re.compile(rf"{MARK}+[^{MARK}{breaks}]*|[^{MARK}{breaks}]+" + r"|\n" * bool(breaks))

    def words(self, text: str) -> list[str]:
        return self.word.findall(MARK + text.replace(" ", MARK)) if text else []

    def learn(self, words: set[str]) -> None:
        """Encode all words that are not known yet, sharing work between common prefixes."""
        if self.held > 0.75 * self.most_bytes:
            self.known, self.held = {}, 0
        last: list[int] = [self.none]  # last piece of each prefix of the previous word
        opened: list[str] = [""]  # longest end of each prefix that begins a piece
        previous = ""
        for word in sorted(word for word in words if word not in self.known):
            same = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:], opened[same + 1:]
            self._extend(word, last, opened)
            self.known[word] = ids = self._ids(word, last)
            self.held += getsizeof(word) + getsizeof(ids) + ENTRY_BYTES
            previous = word

    def _extend(self, word: str, last: list[int], opened: list[str]) -> None:
        endings, apart, none = self.vocabulary.endings.get, self.apart, self.none
        text = opened[-1]
        for end in range(len(last), len(word) + 1):
            text += word[end - 1]
            while (pieces := endings(text)) is None:
                text = text[1:]
            for piece, length in pieces:
                pair = last[end - length] * none + piece
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) * PAIR_BYTES > 0.25 * self.most_bytes:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(last[end - length], piece)
                if fits:
                    last.append(piece)
                    break
            else:
                last.append(none)
            opened.append(text)

    def steps(self, piece: int) -> list[tuple[float, str, str]]:
        """How merging neighbours, best score first, then leftmost, builds a piece from its characters.

        Each step has the rank of the next merge and the first and last part before it; none
        follows the whole piece. The list is empty if merging ends before.
        """
        if piece not in self.merges:
            rank, parts, steps = self.vocabulary.ranks.get, list(self.vocabulary.texts[piece]), []
            each = [rank(a + b, inf) for a, b in zip(parts, parts[1:])]
            while each and (best := min(each)) < inf:
                steps.append((best, parts[0], parts[-1]))
                at = each.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                del each[at]
                for i in range(max(at - 1, 0), min(at + 1, len(each))):
                    each[i] = rank(parts[i] + parts[i + 1], inf)
            self.merges[piece] = [] if each else [*steps, (inf, parts[0], parts[0])]
        return self.merges[piece]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces ends with these two.

        Both are built side by side; they don't stay apart if a merge across the border comes first.
        """
        after = self.steps(right)
        if left == self.none or not after:
            return bool(after)
        before, rank = self.steps(left), self.vocabulary.ranks.get
        i = j = 0
        while before:
            (a, _, end), (b, start, _) = before[i], after[j]
            across = rank(end + start, inf)
            if across < a and across <= b and across < inf:
                return False
            if a == b == inf:
                return True
            if a <= b:
                i += 1
            else:
                j += 1
        return False

    def _ids(self, word: str, last: list[int]) -> bytes:
        found, end, texts = [], len(word), self.vocabulary.texts
        while end:
            piece = last[end]
            if piece == self.none:
                end -= 1
                found += [self.vocabulary.byte_ids[b] for b in reversed(word[end].encode())]
            else:
                end -= len(texts[piece])
                found.append(piece)
        return array("i", found[::-1]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.words(text) for text in texts]
        self.learn(set(chain.from_iterable(split)))
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), np.int32) for words in split]


def decode(vocabulary: Vocabulary, ids: list[int] | np.ndarray) -> str:
    """The text of piece ids; the mark that every encoding starts with is dropped."""
    text = b"".join(map(vocabulary.surfaces.__getitem__, ids)).decode(errors="replace")
    return text.removeprefix(" ")


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's doc_id, pieces (array of ids), n_pieces and restored.

    `restored` tells whether decoding the pieces gives the text back; only texts
    that hold the mark character itself do not come back.
    The model is read once here and sent to the workers (its size is that of the
    vocabulary). A worker keeps its encoder, and so the words it knows, between tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(Vocabulary.read(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            _, starts = np.unique(np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE, return_index=True)
            for start, end in pairwise([*starts.tolist(), batch.num_rows]):
                rows = batch.slice(start, end - start)
                texts = rows.column("text").to_pylist()
                pieces = encoder.encode(texts)
                restored = [decode(encoder.vocabulary, p.tolist()) == t for p, t in zip(pieces, texts)]
                ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                yield pa.record_batch(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(pieces)),
                     pa.array(np.diff(ends)), pa.array(restored, pa.bool_())],
                    names=["doc_id", "pieces", "n_pieces", "restored"])

    return identified(docs, id_col, text_col).select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, pieces array<int>, n_pieces int, restored boolean")


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id",
                  pieces_col: str = "pieces") -> DataFrame:
    """Every row's doc_id and text, from the piece ids; null ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(vocabulary.value, ids) for ids in batch.column("pieces").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    pieces = F.coalesce(F.col(pieces_col), F.array().cast("array<int>"))
    return encoded.select(F.col(id_col).cast("bigint").alias("doc_id"), pieces.alias("pieces")).mapInArrow(
        run, "doc_id bigint, text string")
