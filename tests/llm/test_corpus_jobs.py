"""The corpus jobs against brute-force versions, on small rows made up here."""

import hashlib
import os
import random
import re
import sys
import time

import numpy as np
import pytest

from matchcast.llm import quality
from matchcast.llm.exact_dedup import exact_duplicates
from matchcast.llm.language import declared_language, identify, learn_languages, read_pages
from matchcast.llm.line_dedup import drop_shared_lines
from matchcast.llm.main_text import extract_main_text, main_text
from matchcast.llm.mixture import mixed_documents, taken_words
from matchcast.llm.near_dedup import near_duplicates
from matchcast.llm.piece_encoding import PieceEncoder, Vocabulary, decode_pieces, encode_pieces
from matchcast.llm.token_counts import count_tokens
from matchcast.llm.vector_dedup import vector_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id bigint, text string, source string, n_lines string, text_hash string, kept string"
SHARED = "A line that several documents hold"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def rows():
    """Made-up documents: families of near copies, copies, shared lines, odd and empty texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=60)
        for changes in (0, 0, 2, 5, 9):
            copy = list(base)
            for i in rng.sample(range(60), changes):
                copy[i] = rng.choice(words)
            texts.append(" ".join(copy[:30]) + "\n" + " ".join(copy[30:]))
    texts += [f"own {i}\n  {SHARED.upper()}\t\n{SHARED}\nend" for i in range(5)]
    texts += [None, "", " \t\n ", "one", "ONE", "<|endoftext|> 漢字 🎉  x", "word " * 3000]
    found = [(i * 3, t, (None, "a", "b", "c")[i % 4], "x", "y", "z") for i, t in enumerate(texts)]
    return found + [found[0], (None, "no id", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), COLUMNS).repartition(5).cache()


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def distinct_rows():
    return {(r[0], r[1] or "") for r in rows()}


def test_shared_lines_stay_in_the_latest_document(docs, none):
    def key(line):
        return line.encode().lower().strip(b" \t\n\x0b\x0c\r").decode()

    holders = {}
    for doc, text in distinct_rows():
        for line in text.split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add((-1 if doc is None else doc, text))
    result = drop_shared_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    found = result.collect()
    assert len(found) == len(rows()) and any(r.n_dropped for r in found)
    expected = []
    for doc, text, *_ in rows():
        text, me = text or "", (-1 if doc is None else doc, text or "")
        kept = [x for x in text.split("\n") if len(holders.get(key(x), ())) < 3 or max(holders[key(x)])[0] == me[0]]
        expected.append((doc or -1, "\n".join(kept), text.count("\n") + 1))
    assert sorted((r.doc_id or -1, r.text, r.n_lines) for r in found) == sorted(expected)
    assert drop_shared_lines(none).count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(docs, none, words):
    def shingles(text):
        found = (text or "").encode().lower().split()
        size = min(words, len(found))
        return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()

    sets = {r[0]: shingles(r[1]) for r in rows() if r[0] is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates(docs, words=words).collect()
    assert len(found) == len(rows())
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert all(r.kept for r in found if r.doc_id is None)
    assert near_duplicates(none).count() == 0


@pytest.mark.parametrize("capacity", [1_000_000, 8])
def test_exact_duplicates(docs, none, capacity):
    groups = {}
    for doc, text, *_ in rows():
        groups.setdefault(text or "", []).append(doc)
    found = exact_duplicates(docs, capacity=capacity).collect()
    assert len(found) == len(rows())
    expected = {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in ids if i is not None), default=None), len(ids))
                for t, ids in groups.items()}
    assert all(expected[r.text_sha256] == (r.keep_id, r.group_size) for r in found)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_duplicates(none).count() == 0


def test_mixture_meets_its_targets(docs, none):
    found = taken_words(docs, block_words=16).collect()
    size = {(d, t, s): len(WORD.findall(t or "")) for d, t, s, *_ in rows()}
    assert sum(r.size for r in found) == sum(size.values())
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    taken = {}
    for r in found:
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(words - target) <= 1 for target, words in taken.items())
    assert sum(taken) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(str, found)) == sorted(map(str, taken_words(docs, block_words=16).collect()))
    mixed = mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    originals = {r[0]: set(WORD.findall(r[1] or "")) for r in rows()}
    texts = mixed.collect()
    extra = sum(r.taken for r in found if r.doc_id == rows()[0][0])  # of the repeated row
    assert sum(len(WORD.findall(r.text)) for r in texts) == sum(taken.values()) + extra
    assert all(set(WORD.findall(r.text)) <= originals[r.doc_id] for r in texts if r.doc_id)
    assert taken_words(none).count() == 0 and mixed_documents(none).count() == 0


@needs_tokenizers
def test_pieces_equal_the_library_and_decode_back(docs, none):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    encoded = encode_pieces(docs, file)
    found = encoded.collect()
    assert sorted((r.doc_id or -1, r.pieces) for r in found) == sorted((r[0] or -1, library.encode(r[1] or "")) for r in rows())
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in found)
    assert sorted((r.doc_id or -1, r.text) for r in decode_pieces(encoded, file).collect()) == sorted(
        (r[0] or -1, r[1] or "") for r in rows())
    assert encode_pieces(none, file).count() == 0


@needs_tokenizers
def test_new_words_take_few_looks_at_merge_ranks():
    from sentencepiece import SentencePieceProcessor

    class Counted(dict):
        looks = 0

        def get(self, *key):
            self.looks += 1
            return super().get(*key)

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    vocabulary, library, rng = Vocabulary.read(file), SentencePieceProcessor(model_file=file), random.Random(8)
    vocabulary.ranks = Counted(vocabulary.ranks)
    encoder = PieceEncoder(vocabulary)
    # Made-up words of common syllables, and some characters that the model does not know.
    parts = ["the", "ing", "er", "on", "re", "sch", "ati", "é", "ü", ",", "!!", "\u16a0", "\U00011db4", "0", "E", " "]
    texts = ["".join(rng.choices(parts, k=400)) for _ in range(60)]
    assert [p.tolist() for p in encoder.encode(texts)] == library.encode(texts)
    assert vocabulary.ranks.looks < 8 * len(encoder.apart)


@needs_tokenizers
def test_token_counts_equal_the_library(docs, none):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    for frequent in (1, 1000):
        found = count_tokens(docs, file, frequent=frequent).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in found) == sorted(
            (r[0] or -1, len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids))
            for r in rows())
        assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert count_tokens(none, file).count() == 0


@needs_tokenizers
def test_letters_newer_than_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rng = random.Random(6)
    signs = ["'s", " ", "a", "1", "é", "漢", "\U00011DB4", "\U0001F389", "\U00010D4A", "\U000323B0", "\u1C8A", "\U0001E5F1", "\x1c", "\u3000"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 9))) for _ in range(3000)] + ["漢字" * 5000]
    found = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path).collect()
    library = Tokenizer.from_file(path)
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


@needs_tokenizers
def test_remembered_words_are_bounded_in_bytes():
    vocabulary = Vocabulary.read(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    small, large = PieceEncoder(vocabulary, most_bytes=1 << 20), PieceEncoder(vocabulary)
    rng = random.Random(5)
    for _ in range(30):
        texts = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(300)) for _ in range(20)]
        assert [p.tolist() for p in small.encode(texts)] == [p.tolist() for p in large.encode(texts)]
        held = sum(map(sys.getsizeof, [*small.known, *small.known.values()]))
        assert held < 1 << 20 and len(small.apart) < 2000


def test_main_text_leaves_out_what_is_not_the_article(spark):
    long = "word " * 30
    page = (f'<html><head><title>T</title></head><body><nav><li>Menu</nav><div class="ad">Buy</div><article><h1>A &amp; B'
            f'</h1><p><b>First<br>line<p>Oh.</p><script>"</p>x"</script><div class="cookie-notice">Yes?</div><p>{long}'
            '</article><section id="comments"><p>Nice</p></section><footer>End')
    assert main_text(page) == f"A & B\n\nFirst line\n\nOh.\n\n{long.strip()}"
    undeclared = f"<body><div id=menu>Home</div><div><p>{long}<p>Short.</div><aside>Also</aside>"
    assert main_text(undeclared) == f"{long.strip()}\n\nShort."
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (None, "v", "", None)],
                                  "page_id bigint, url string, html string, text string")
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert found[1].n_chars == len(main_text(page)) and found[2].text == "" == found[None].text


def test_main_text_judges_parts_by_name_and_text():
    long = ("word " * 30).strip()
    for part in ('<div class="ad-slot">Buy it</div>', '<div id="related-articles"><p>Read this</p></div>',
                 '<div class="recommended">More</div>', '<section id="comments"><article>Nice</article><p>Reply</p></section>'):
        assert main_text(f"<body><article><p>{long}</p>{part}<p>{long}</article>") == f"{long}\n\n{long}"
        assert main_text(f"<body><p>{long}</p>{part}<p>{long}") == f"{long}\n\n{long}"
    teaser, comment = '<article class="teaser"><p>Short</article>', f"<div class=comments><article>{long * 5}</article></div>"
    assert main_text(f"<main><h1>Title</h1><article><p>{long}</article>{teaser}</main>{teaser}{comment}") == f"Title\n\n{long}"
    assert main_text(f'<div class="post comments-open"><p>{long}</div>') == long
    links = "".join(f'<p><a href="/{i}">Link {i}</a>' for i in range(6))
    assert "Link 5" not in main_text(f"<article><p>{long}</p>{links}</article>")


@pytest.mark.parametrize("broken", ["<b ", "<script ", '<a href="', "<a b='\" ", "<html ", "<!--", "</script ", "<div class=ad>",
                                    "<article>", "<p>x", "<title>"])
def test_broken_pages_take_time_in_proportion_to_their_length(broken):
    page = "<p>Start</p>" + broken * (500_000 // len(broken))
    begin = time.monotonic()
    assert main_text(page) is not None and declared_language(page) is None
    assert time.monotonic() - begin < 20


def test_main_text_keeps_runs_of_short_lines():
    long = ("word " * 30).strip()
    items = [f"List item no. {i}" for i in range(7)]
    short = "".join(f"<li>{i}</li>" for i in items)
    menu = "".join(f'<li><a href="/{i}">Menu {i}</a></li>' for i in range(9))
    for parts in ([long, *items, long], [*items, long], [long, *items], items):
        body = "".join(f"<p>{long}</p>" if part == long else f"<li>{part}</li>" for part in parts)
        assert main_text(f"<body><div>{body}</div></body>") == "\n\n".join(parts)
    links = main_text(f"<body><p>{long}</p><ul>{menu}</ul><p>{long}</p>")
    assert all(f"Menu {i}" in links for i in range(9))
    around = main_text(f"<body><ul>{menu}</ul><p>{long}</p><ul>{short}</ul><p>{long}</p><ul>{menu}</ul>")
    assert all(item in around for item in items) and "Menu 4" not in around


def test_main_text_keeps_wrappers_whatever_their_name():
    long = ("word " * 30).strip()
    text = f"<p>{long}</p><p>Short.</p><p>{long}</p>"
    expected = f"{long}\n\nShort.\n\n{long}"
    beside = '<div class="site-footer">Imprint</div><nav><a href="/">Home</a></nav><div class="sidebar">Also</div>'
    for wrapper in ("<form>", '<div class="has-sidebar">', '<div class="sidebar">', '<div class="content no-sidebar">'):
        wrapped = f"{wrapper}{text}{beside}</{wrapper[1:].split()[0].strip('>')}>"
        assert main_text(f"<body>{wrapped}</body>") == expected
        assert main_text(f"<body><p>Outside</p><article>{wrapped}</article></body>") == expected
    comments = f'<div id="comments"><p>{long * 9}</p></div>'
    assert main_text(f"<body><form>{text}</form>{comments}</body>") == expected
    assert main_text(f"<body>{comments}</body>") == long * 9


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 20))
    data = [(i, (centres[i % 12] + rng.normal(size=20) * 0.25 * (i % 3)).astype(np.float32).tolist(), i % 2)
            for i in range(240)]
    data += [(240, data[0][1], 0), (241, data[0][1], None), (242, None, 0), (243, [0.0] * 20, 0),
             (244, [float("nan")] * 20, 0), (245, [None] * 20, 0), (246, [1.0], 0)]
    vectors = spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int").repartition(4)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(vectors).collect()}
    usable = [(i, np.array(v, float), label) for i, v, label in data[:241]]
    links, group = dict.fromkeys(range(247), 0), {i: i for i in range(247)}
    for i, v, label in usable:
        for j, w, other in usable:
            if i < j and label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i] += 1
                links[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert sum(links.values()) > 100
    assert found == {i: (links[i], group[i]) for i in range(247)}


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, quality.train(docs, labels))
    held = scored.join(labels, "doc_id").filter("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id bigint, text string")
    found = quality.score_quality(odd, quality.ByteNetwork()).collect()
    assert len(found) == 3 and all(0 <= r.score <= 1 for r in found)


def test_languages_on_documents_of_known_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    model = learn_languages(read_pages(spark.read.parquet(f"{folder}/pages.parquet")))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = docs.selectExpr("doc_id row_id", "text", "string(null) declared", "string(null) url", "source host")
    found = identify(texts, model).withColumnRenamed("row_id", "doc_id").join(docs, "doc_id").collect()
    assert np.mean([r.language == r.lang and r.accepted for r in found]) > 0.98
    odd = spark.createDataFrame([(1, None, "de", None, None), (2, "123", None, "http://a.de/fr/1", "a.de"), (None, "the", "xx", "?", "")],
                                "row_id bigint, text string, declared string, url string, host string")
    found = {r.row_id: r for r in identify(odd, model).collect()}
    assert found[1].language is None and not found[1].accepted and found[2].language is None
    assert len(found) == 3


def test_every_declared_language_is_learned(spark):
    """300 languages made up for the test, each with words of its own."""
    rng = random.Random(7)
    codes = [a + b + "x" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmno"]
    words = {code: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)] for code in codes}
    read = spark.createDataFrame([(i, " ".join(words[c] * 20), c) for i, c in enumerate(codes)],
                                 "row_id bigint, text string, declared string").repartition(2)
    model = learn_languages(read)
    assert model.languages == codes
    texts = spark.createDataFrame([(i, " ".join(rng.choices(words[c], k=30))) for i, c in enumerate(codes)],
                                  "row_id bigint, text string").selectExpr(
        "*", "string(null) declared", "string(null) url", "string(null) host")
    found = {r.row_id: r for r in identify(texts, model).collect()}
    assert all(found[i].language == c and found[i].accepted for i, c in enumerate(codes))


def test_large_buckets_carry_no_other_bands(spark, monkeypatch):
    # Made-up sets of one bucket: rows 0 and 1 are alike, and all rows have bands that no other row shares.
    from matchcast.llm import near_dedup as near
    tables, write = {}, near.written
    monkeypatch.setattr(near, "written", lambda df, job: tables.setdefault(job, write(df, job)))
    rows = [(i, [10 * i + 1000, 7, 10 * i + 1001], [0] * 6, [max(i, 1) * 100 + n for n in range(9)])
            for i in range(near.SMALL + 6)]
    sets = spark.createDataFrame(rows, "doc_id bigint, bands array<bigint>, signature array<bigint>, "
                                       "shingles array<bigint>")
    members = sets.selectExpr("7L AS band", "doc_id", "doc_id AS component")
    links = near._remaining_links(members, sets.drop("shingles"), sets.select("doc_id", "shingles"), 80).collect()
    assert {tuple(sorted(r)) for r in links} == {(0, 1)}
    assert {tuple(r.bands) for r in tables["large_buckets"].collect()} == {(7,)}


def test_pairs_of_tiles_are_joined_without_splitting_partitions(spark):
    # Made-up sets of one bucket, under limits that let a join split any partition.
    from matchcast.llm import near_dedup as near
    limits = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1b",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in limits}
    rows = [(i, [7], [0] * 6, [max(i, 1) * 1000 + n for n in range(200)]) for i in range(4 * near.SMALL)]
    sets = spark.createDataFrame(rows, "doc_id bigint, bands array<bigint>, signature array<bigint>, "
                                       "shingles array<bigint>")
    members = sets.selectExpr("7L AS band", "doc_id", "doc_id AS component")
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        links = near._remaining_links(members, sets.drop("shingles"), sets.select("doc_id", "shingles"), 80)
        assert {tuple(sorted(r)) for r in links.collect()} == {(0, 1)}
        assert "skew=true" not in links._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
