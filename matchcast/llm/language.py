"""Language identification by Bayesian evidence fusion.

Four kinds of evidence about a text multiply into one posterior over languages:

- the text: three-byte sequences, with frequencies learned from all web pages by the
  language that their markup declares;
- the declared markup language itself, which is right for most pages but not for all;
- the address: a country or language code as top-level domain or first path segment;
- the host: how often its other texts are in each language, smoothed towards its
  domain and that towards all texts, so a host with few texts follows its domain.

Every declared language is learned, however many there are: frequencies, posteriors and
host counts hold only the sequences and languages that occur in them.

Host counts are sums of posteriors, taken by grouped aggregation over narrow rows; the
texts themselves are never shuffled. A text with no letters at all, null or empty, gets no
language and probability 0; other texts get their likeliest one. Rows that repeat an
id stay as they are. A text that the likeliest language's frequencies explain no better than
evenly spread ones (`fit` up to 0) is in none of the languages and is not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.main_text import main_text
from matchcast.llm.tables import written

BUCKETS = 1 << 15
# Chance that a declaration or an address names the true language.
DECLARED_RIGHT, ADDRESS_RIGHT = 0.9, 0.8
SMOOTHING = 10.0  # texts that a host or domain needs to count as much as what is above it
NO_CHANCE = 92.0  # no host makes up for text evidence that is e**92 times weaker than the best
HELD = 256  # languages that a task counts at a time
SURE_AFTER = 200.0  # sequences of a text are not independent; longer texts add no more certainty
HTML = re.compile(r"<html\b[^>]*", re.I)
LANG = re.compile(r"""\blang\s*=\s*["']?\s*([a-z]{2,3})\b""", re.I)
# Top-level domains of countries with one main language of another code.
COUNTRIES = {"at": "de", "uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "mx": "es", "ar": "es",
             "cl": "es", "co": "es", "pe": "es", "br": "pt", "jp": "ja", "cn": "zh", "kr": "ko", "cz": "cs",
             "dk": "da", "se": "sv", "gr": "el", "ua": "uk"}


def sequences(text: bytes) -> np.ndarray:
    """Bucket numbers of the three-byte sequences of the letters, A-Z in lower case."""
    letters = b" " + b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower())) + b" "
    if len(letters) < 3:
        return np.empty(0, np.int64)
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    mixed = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(2654435761)
    return (mixed >> np.uint32(17)).astype(np.int64)


def declared_language(page: str) -> str | None:
    """The code that the page's markup declares."""
    found = (LANG.search(tag[0]) for tag in HTML.finditer(page))
    return next((code[1].lower() for code in found if code), None)


@dataclass
class TextModel:
    """Logarithms of sequence frequencies.

    `unseen` has each language's value for sequences that it lacks. `gains` has what the others
    have above that, bucket by bucket: those of bucket b are at starts[b]:starts[b + 1], and
    `owners` has their languages.
    """

    languages: list[str]
    unseen: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    gains: np.ndarray

    def evidence(self, text: bytes) -> tuple[np.ndarray | None, float]:
        """Log-likelihood by language, and the best language's gain over even frequencies."""
        found = sequences(text)
        if not len(found):
            return None, 0.0
        times = np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(times)
        starts, sizes = self.starts[used], self.starts[used + 1] - self.starts[used]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        sums = np.bincount(self.owners[at], self.gains[at] * np.repeat(times[used], sizes), len(self.languages))
        mean = self.unseen + sums / len(found)
        return mean * min(len(found), SURE_AFTER), float(mean.max() + np.log(BUCKETS))


def read_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Columns row_id, text (main text), declared (markup language) and url of web pages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column("html").to_pylist()
            declared = [declared_language(page) for page in pages]
            yield pa.record_batch([batch.column("row_id"), pa.array(map(main_text, pages), pa.string()),
                                   pa.array(declared, pa.string()), batch.column("url")],
                                  names=["row_id", "text", "declared", "url"])

    return pages.select(F.col(id_col).cast("bigint").alias("row_id"), F.coalesce(html_col, F.lit("")).alias("html"),
                        F.col(url_col).cast("string").alias("url")).mapInArrow(
        run, "row_id bigint, text string, declared string, url string")


def learn_languages(read: DataFrame) -> TextModel:
    """Sequence frequencies of every declared language, over all pages.

    Tasks count within themselves; what is collected is bounded by the sequences that each
    language has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for language, total in counts.items():
                used = np.flatnonzero(total)
                yield pa.record_batch([pa.array([language] * len(used), pa.string()), pa.array(used, pa.int64()),
                                       pa.array(total[used])], names=["language", "bucket", "n"])
            counts.clear()

        for batch in batches:
            for language, text in zip(batch.column("declared").to_pylist(), batch.column("text").to_pylist()):
                if language not in counts and len(counts) == HELD:
                    yield from counted()
                total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                np.add.at(total, sequences(text.encode()), 1)
        yield from counted()

    declared = read.filter("declared is not null")
    languages = sorted(r.declared for r in declared.select("declared").distinct().collect()) or ["und"]
    counts = declared.select("declared", "text").mapInArrow(
        run, "language string, bucket bigint, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    named = counts["language"].combine_chunks().dictionary_encode()
    numbers = {language: i for i, language in enumerate(languages)}
    owners = np.array([numbers[l] for l in named.dictionary.to_pylist()], np.int32)[named.indices.to_numpy()]
    buckets, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    order = np.lexsort((owners, buckets))
    totals = np.bincount(owners, n, len(languages)) + 0.5 * BUCKETS
    return TextModel(languages, np.log(0.5 / totals), np.searchsorted(buckets[order], np.arange(BUCKETS + 1)),
                     owners[order], np.log1p(2.0 * n[order]).astype(np.float32))


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of a column; empty ones for nulls."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def identify(texts: DataFrame, model: TextModel, least_fit: float = 0.0) -> DataFrame:
    """Every row's row_id, language, probability, fit and accepted.

    `texts` has row_id, text, declared, url and host (any name of a text's origin; null means none).
    A text is accepted if it has a language and its `fit` is above `least_fit`.
    """
    languages, size = model.languages, len(model.languages)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Posteriors by text, markup and address, of the languages that have a chance."""
        numbers = {language: i for i, language in enumerate(languages)}
        votes = [np.log(right) - np.log((1 - right) / max(1, size - 1)) for right in (DECLARED_RIGHT, ADDRESS_RIGHT)]
        for batch in batches:
            ats, owns, fits = [], [], []
            for text, declared, segment, top in zip(*(batch.column(c).to_pylist() for c in ("text", "declared", "segment", "top"))):
                logs, fit = shared.value.evidence(text)
                fits.append(fit)
                if logs is None:
                    ats.append(None)
                    owns.append(None)
                    continue
                for named, vote in zip((declared, segment if segment in numbers else COUNTRIES.get(top, top)), votes):
                    if named in numbers:
                        logs[numbers[named]] += vote
                logs -= logs.max()
                at = np.flatnonzero(logs > -NO_CHANCE)
                own = np.exp(logs[at])
                ats.append(at)
                owns.append(own / own.sum())
            yield pa.record_batch(
                [batch.column("row_id"), batch.column("host"), pa.array(fits, pa.float64()),
                 pa.array(ats, pa.list_(pa.int32())), pa.array(owns, pa.list_(pa.float64()))],
                names=["row_id", "host", "fit", "at", "own"])

    scored = texts.select(
        "row_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), "declared", F.coalesce("host", F.lit("")).alias("host"),
        F.lower(F.regexp_extract("url", r"^[a-z]+://[^/]+/([A-Za-z]{2})(?:[/?#]|$)", 1)).alias("segment"),
        F.lower(F.regexp_extract("url", r"^[a-z]+://[^/:]+\.([A-Za-z]{2})(?:[:/?#]|$)", 1)).alias("top")).mapInArrow(
        score, "row_id bigint, host string, fit double, at array<int>, own array<double>")
    own = written(scored.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)), "language_evidence")
    by_host = own.select("host", "domain", F.explode(F.arrays_zip("at", "own")).alias("x")).groupBy(
        "host", "domain", F.col("x.at").alias("at")).agg(F.sum("x.own").alias("n"))
    by_host = written(by_host, "language_hosts")

    def sums(key: str) -> DataFrame:
        """For each host or domain, the languages of its texts and how many are in each."""
        found = by_host.groupBy(key, "at").agg(F.sum("n").alias("n")).groupBy(key).agg(
            F.collect_list(F.struct("at", "n")).alias("x"))
        return found.select(key, F.col("x.at").alias(f"{key}_at"), F.col("x.n").alias(f"{key}_n"))

    everywhere = np.ones(size)
    for r in by_host.groupBy("at").agg(F.sum("n").alias("n")).collect():
        everywhere[r["at"]] += r["n"]
    overall = everywhere / everywhere.sum()

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weigh each text's own posterior by shares among the other texts of its host and domain."""
        for batch in batches:
            found, chances = [], []
            for at, own, *groups in zip(*(_lists(batch.column(c)) for c in (
                    "at", "own", "domain_at", "domain_n", "host_at", "host_n"))):
                if not len(at):
                    found.append(None)
                    chances.append(0.0)
                    continue
                prior = overall[at]
                for group_at, n in (groups[:2], groups[2:]):
                    counts = np.zeros(size)
                    counts[group_at] = n
                    counts[at] = np.maximum(counts[at] - own, 0.0)
                    prior = (counts[at] + SMOOTHING * prior) / (counts.sum() + SMOOTHING)
                fused = own * prior
                best = int(fused.argmax())
                found.append(languages[at[best]])
                chances.append(float(fused[best] / fused.sum()))
            yield pa.record_batch([batch.column("row_id"), pa.array(found, pa.string()), pa.array(chances, pa.float64()),
                                   batch.column("fit")], names=["row_id", "language", "probability", "fit"])

    fused = own.join(sums("host"), "host", "left").join(sums("domain"), "domain", "left").select(
        "row_id", "fit", "at", "own", "domain_at", "domain_n", "host_at", "host_n").mapInArrow(
        fuse, "row_id bigint, language string, probability double, fit double")
    return fused.withColumn("accepted", F.col("language").isNotNull() & (F.col("fit") > least_fit))


def host_of(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z]+://([^/:?#]+)", 1)), F.lit(""))
