"""Phrases against a plain version, on texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from matchcast.llm import collocations
from matchcast.llm.collocations import Trie, mine_phrases, split_words


def plain(rows, longest=3, min_count=10, covered=50, top=2000):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = set()
    for lang, found in counts.items():
        scored = []
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for part in {p[i:i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}:
                inside[part] = max(inside[part], a)
        for p, a in candidates.items():
            score, _, left, right = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            if 100 * inside[p] < covered * a:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return result


def rows():
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "São", "Paulo", "são", "漢字", "a", "ab", "abc", "x y", "\x1c", "🎉"]
    texts = []
    for i in range(220):
        text = "".join(rng.choice(words) + rng.choice((" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", " ; ", "\r\n"))
                       for _ in range(rng.choice((0, 1, 3, 30, 80))))
        texts.append((text, ("en", "de", None, "", "a\nb")[i % 5]))
    return texts + [(None, "en"), (None, None), (" . ", "fr"), ("go go go go " * 40, "en"), texts[5], ("x" * 3000 + " y ", "de")] + [
        ("x" * 3000 + " y", "de")] * 12


@pytest.mark.parametrize("block, trie_bytes, options", [
    (1 << 22, 1 << 24, {}), (50, 4000, {"longest": 4, "min_count": 4, "covered": 90, "top": 20})])
def test_phrases_match_the_plain_version(spark, monkeypatch, block, trie_bytes, options):
    monkeypatch.setattr(collocations, "BLOCK", block)
    monkeypatch.setattr(collocations, "TRIE_BYTES", trie_bytes)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows()], "text string, lang string, phrase string, n int").repartition(3)
    found = mine_phrases(docs, **options).collect()
    assert {tuple(r) for r in found} == plain(rows(), **options) and found
    assert len(found) == len(set(found))
    assert mine_phrases(docs.limit(0)).count() == 0
    assert mine_phrases(docs, min_count=10**6).count() == 0


def test_trie_finds_its_keys_and_no_others():
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzäöü漢字"
    known = sorted({"".join(rng.choices(letters, k=rng.randint(1, 6))).encode() + b" " for _ in range(20000)})
    trie = Trie([b"en\n" + k for k in known])
    others = ["".join(rng.choices(letters, k=rng.randint(1, 6))).encode() + b" " for _ in range(20000)]
    found = trie.find(split_words(b"".join(known + others)), 1, trie.state(b"en\n"))
    number = {k: i for i, k in enumerate(known)}
    assert found.tolist() == [number.get(k, -1) for k in known + others]
    assert trie.state(b"de\n") == -1 and len(trie.base) < 8 * np.count_nonzero(trie.check >= 0)
