"""Text quality by a small convolutional network over bytes.

A document is cut into overlapping chunks of bytes that cover all of it. Learned
filters slide over each chunk; the strongest response of every filter in the chunk
(max pooling), together with the share of bytes that repeat what stands a few words
before, gives the chunk's score. The mean over the chunks, scaled on the training
documents, becomes the probability that the text is of good quality.

The network is trained on a bounded sample of labelled documents; the filters
are then turned into tables of byte pairs, so that scoring only looks up and adds. Null and empty texts are one chunk of padding and get its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tables import identified

CHUNK, STEP = 256, 192
WIDTH, FILTERS, DEPTH = 6, 16, 8  # filter length in bytes, filters, numbers for each byte
FARTHEST = 48  # how far back a repetition is looked for
CHUNKS_AT_ONCE = 2048


def chunks(text: bytes) -> np.ndarray:
    """Overlapping rows of CHUNK bytes that cover the text; the last is padded with zeros."""
    count = max(1, -(-(len(text) - CHUNK) // STEP) + 1)
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def repetition(rows: np.ndarray) -> np.ndarray:
    """Share of even positions whose next eight bytes also stand up to FARTHEST bytes before."""
    length = (rows.shape[1] - 7) // 2 * 2
    eight = np.zeros((len(rows), length), np.uint64)
    for i in range(8):
        eight |= rows[:, i:i + length].astype(np.uint64) << np.uint64(8 * i)
    codes = ((eight * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    even, odd = np.ascontiguousarray(codes[:, ::2]), np.ascontiguousarray(codes[:, 1::2])
    seen = np.zeros(even.shape, bool)
    for back in range(1, FARTHEST):
        before = odd if back % 2 else even
        half = (back + 1) // 2
        seen[:, half:] |= even[:, half:] == before[:, :-half]
    seen &= even != 0  # padding
    return seen.mean(axis=1, dtype=np.float32)


def strongest(responses: np.ndarray) -> np.ndarray:
    """Maximum over the positions (axis 1), by halves."""
    while responses.shape[1] > 1:
        half = (responses.shape[1] + 1) // 2
        responses = np.maximum(responses[:, :half], responses[:, -half:])
    return responses[:, 0]


class ByteNetwork:
    """Byte vectors, filters over WIDTH bytes, max pooling, and a linear chunk score."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, DEPTH)), "filters": rng.normal(0, 0.2, (WIDTH, DEPTH, FILTERS)),
            "offsets": np.zeros(FILTERS), "out": rng.normal(0, 0.1, FILTERS + 1), "bias": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.scale = (1.0, 0.0)
        self.tables: np.ndarray | None = None  # made from the weights for scoring

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tables": None}

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Filter responses at every second position: chunks x positions x filters."""
        vectors = self.weights["bytes"][rows]
        positions = (rows.shape[1] - WIDTH) // 2 + 1
        return sum(vectors[:, i:i + 2 * positions - 1:2] @ self.weights["filters"][i] for i in range(WIDTH))

    def pair_tables(self) -> np.ndarray:
        """What each pair of bytes adds to the filters' responses, by its place under them."""
        single = np.einsum("bd,wdf->wbf", self.weights["bytes"], self.weights["filters"])
        return np.stack([(single[i + 1][:, None] + single[i][None]).reshape(65536, FILTERS)
                         for i in range(0, WIDTH, 2)])

    def chunk_scores(self, rows: np.ndarray) -> np.ndarray:
        if self.tables is None:
            self.tables = self.pair_tables()
        scores = []
        for start in range(0, len(rows), 64):  # blocks that stay in the processor's cache
            block = np.ascontiguousarray(rows[start:start + 64])
            pairs = block.view("<u2")  # first byte in the low half
            positions = pairs.shape[1] - WIDTH // 2 + 1
            total = np.take(self.tables[0], pairs[:, :positions], axis=0)
            for i in range(1, WIDTH // 2):
                total += np.take(self.tables[i], pairs[:, i:i + positions], axis=0)
            pooled = np.maximum(strongest(total) + self.weights["offsets"], 0)
            features = np.column_stack([pooled, repetition(block)])
            scores.append(features @ self.weights["out"] + self.weights["bias"])
        return np.concatenate(scores)

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.004) -> None:
        """Adam steps on the logistic loss of single chunks."""
        self.tables = None
        repeats = np.concatenate([repetition(rows[i:i + 2048]) for i in range(0, len(rows), 2048)])
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        rng, step = np.random.default_rng(9), 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for start in range(0, len(rows), 64):
                batch = order[start:start + 64]
                step += 1
                for name, slope in self._slopes(rows[batch], repeats[batch], labels[batch]).items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.99 * second[name] + 0.01 * slope**2
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
                    self.weights[name] = (self.weights[name] - rate * move).astype(np.float32)

    def _slopes(self, rows: np.ndarray, repeats: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        responses = self.responses(rows)
        at = responses.argmax(axis=1)  # chunks x filters
        pooled = np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + w["offsets"]
        features = np.column_stack([np.maximum(pooled, 0), repeats])
        error = (1 / (1 + np.exp(-(features @ w["out"] + w["bias"]))) - labels) / len(rows)
        back = np.outer(error, w["out"][:-1]) * (pooled > 0)  # chunks x filters
        # Only the bytes under each filter's strongest response take part.
        seen = rows[np.arange(len(rows))[:, None, None], 2 * at[:, :, None] + np.arange(WIDTH)]
        vectors = w["bytes"][seen]
        byte_slopes = np.zeros_like(w["bytes"])
        np.add.at(byte_slopes, seen, np.einsum("cf,wdf->cfwd", back, w["filters"]))
        return {"bytes": byte_slopes, "filters": np.einsum("cf,cfwd->wdf", back, vectors), "offsets": back.sum(axis=0),
                "out": features.T @ error, "bias": error.sum(keepdims=True)}

    def document_scores(self, texts: list[bytes]) -> np.ndarray:
        """Mean chunk score of each text, computed for many texts at once."""
        means, waiting, sizes = [], [], []

        def flush() -> None:
            if sizes:
                scores = self.chunk_scores(np.concatenate(waiting))
                starts = np.cumsum([0, *sizes[:-1]])
                means.append(np.add.reduceat(np.clip(scores, -8, 8), starts) / np.array(sizes))
                waiting.clear()
                sizes.clear()

        for text in texts:
            rows = chunks(text)
            waiting.append(rows)
            sizes.append(len(rows))
            if sum(sizes) > CHUNKS_AT_ONCE:
                flush()
        flush()
        return np.concatenate(means) if means else np.empty(0)

    def calibrate(self, texts: list[bytes], labels: np.ndarray) -> None:
        """Fit scale and shift of the logistic function from mean scores to labels."""
        x = np.column_stack([self.document_scores(texts), np.ones(len(texts))])
        w = np.array([1.0, 0.0])
        for _ in range(25):  # Newton steps with a little shrinkage
            p = 1 / (1 + np.exp(-x @ w))
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1,
                                 x.T @ (p - labels) + 0.1 * (w - [1.0, 0.0]))
        self.scale = float(w[0]), float(w[1])

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] * self.document_scores(texts) + self.scale[1])))


def held_out(id_col: str = "doc_id"):
    """Whether a document is left out of training: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most_documents: int = 4000) -> ByteNetwork:
    """A network fitted to labelled documents outside the held-out fifth.

    Training reads the whole texts of at most `most_documents` documents, the first by hash of
    their id. Without labels the network is untrained.
    """
    marked = labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    marked = marked.filter("label in (0, 1)").filter(~held_out()).dropDuplicates(["doc_id"])
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    texts = identified(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = sorted(texts.join(F.broadcast(marked), "doc_id").collect())  # at most `most_documents` ids
    network = ByteNetwork()
    if not sample:
        return network
    rows, truth = [], []
    for r in sample:
        parts = chunks(bytes(r.text))
        rows.append(parts)
        truth += [r.label] * len(parts)
    network.fit(np.concatenate(rows), np.array(truth, np.float32))
    network.calibrate([bytes(r.text) for r in sample], np.array([r.label for r in sample], float))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Every row's doc_id, held_out, score (probability of good quality) and predicted (0 or 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.probabilities(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = identified(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
