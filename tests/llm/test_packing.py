"""Packed sequences against the tokenizer's own ids, on rows made up here."""

import os
import random

import numpy as np
import pytest

from matchcast.llm.packing import Windows, pack_documents

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
COLUMNS = "doc_id bigint, text string, ids string, start string, sequence_id string"


def rows():
    rng = random.Random(3)
    odd = ["don't", "ÉTÉ", "İstanbul", "é", "́x", "漢字かな", "🎉", "<|endoftext|>", "a b", "x y", "12,5",
           "\x1c", "​", "ΣΑΣ", "ﬁ", "x" * 70,
           "Straße,", "déjà.", "Ÿ", "a..", "a.,", "…,", "é!", "<|endoftext|>.", "H̱a", "ß;x", "N.", ".", "'s,", "x's."]
    texts = [" ".join(rng.choices(odd + ["word", "The", "of"], k=rng.choice((1, 5, 40, 200)))) for _ in range(150)]
    texts += [None, "", " \t\r\n\v\f ", "long " * 9000, "漢" * 900, texts[0]]
    found = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return found + [found[3], (None, "no id", None, None, None)]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("size, open_windows, merge_tokens", [(4096, 64, 1 << 22), (256, 3, 1000), (100, 1, 5000)])
def test_sequences_hold_every_token_once(spark, size, open_windows, merge_tokens):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame(rows(), COLUMNS).repartition(4).cache()
    packed = pack_documents(docs, file, size=size, open_windows=open_windows, merge_tokens=merge_tokens)
    found = packed.collect()
    assert sorted(map(str, found)) == sorted(map(str, packed.collect()))

    expected = sorted((r[0] if r[0] is not None else -1, [*library.encode(r[1] or "", add_special_tokens=False).ids, 2])
                      for r in rows())
    documents, sequences = {}, {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents.setdefault((r.doc_id if r.doc_id is not None else -1, r.doc_tokens), []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    twice = rows()[3][0]
    assert sorted((doc, sum((ids for _, ids in sorted(parts)), [])) for (doc, _), parts in documents.items()
                  if doc != twice) == [e for e in expected if e[0] != twice]
    assert sum(r.length for r in found) == sum(len(ids) for _, ids in expected)
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == size or ends[-1] < size and ends[-1] & (ends[-1] - 1) == 0
    assert pack_documents(docs.limit(0), file).count() == 0


def test_documents_go_where_they_fit_best():
    windows = Windows(10, 2)
    ids = lambda n: b"\0" * 4 * n
    assert not list(windows.add(1, ids(6))) and not list(windows.add(2, ids(7)))
    assert [[p[0] for p in w] for w in windows.add(3, ids(3))] == [[2, 3]]
    assert not list(windows.add(4, ids(5)))
    # Six tokens fit neither the four nor the five left: the fullest window takes four of them.
    assert [[(p[0], len(p[2]) // 4) for p in w] for w in windows.add(5, ids(6))] == [[(1, 6), (5, 4)]]
    assert [(p[0], p[1]) for w in windows.pieces.values() for p in w] == [(4, 0), (5, 4)]
