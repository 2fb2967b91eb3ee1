"""Language identification with a small convolutional network over bytes.

Every text is cut into windows of 256 bytes. Bytes are embedded, filters of several widths run over
the window, each filter keeps its largest response (max pooling), and a softmax layer turns the
responses into language probabilities. A text's prediction averages those of all its windows, each
weighted by its bytes. The network is trained in numpy on the driver, on a bounded sample of labelled
texts (``rows_per_language`` texts with at most ``WINDOWS_PER_TEXT`` windows each); predictions run
on the executors over whole texts.

A null text, or one without any letter, is ``und`` with score 0. Languages without a labelled text
cannot be predicted; without any labelled text everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.sources.tables import read_table

WINDOW = 256
WINDOWS_PER_TEXT = 4
EMBEDDING = 8
WIDTHS = (2, 3, 4, 5)
FILTERS = 12
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Weights: ``embedding`` 256 x e, ``filters`` by width (width * e) x f, ``out`` and biases."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.out, self.out_bias]

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window (n x filters), and where it starts."""
        embedded = self.embedding[windows]
        best, where = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            flat = embedded.reshape(len(windows), -1)
            patches = np.lib.stride_tricks.as_strided(
                flat, (len(windows), WINDOW - width + 1, width * EMBEDDING),
                (flat.strides[0], EMBEDDING * flat.itemsize, flat.itemsize), writeable=False)
            said = patches @ weights
            at = said.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(said, at[:, None], axis=1)[:, 0] + bias)
        return np.maximum(np.concatenate(best, axis=1), 0), np.concatenate(where, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.pooled(windows)[0] @ self.out + self.out_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, zero-padded: (windows, index of the text, bytes in the window)."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(1, -(-lengths // WINDOW))
    joined = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    filled = np.clip(lengths[owner] - (np.arange(len(owner)) - first) * WINDOW, 1, WINDOW)
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), owner, filled


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4,
          batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on windows (n x 256 bytes); classes weigh alike."""
    rng = np.random.default_rng(seed)
    init = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = ByteNetwork(languages, init(256, EMBEDDING) * 8, [init(w * EMBEDDING, FILTERS) for w in WIDTHS],
                      [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                      init(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))
    weight = (1 / np.maximum(1, np.bincount(labels, minlength=len(languages))))[labels]
    weight /= weight.mean()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step, steps = 0, epochs * -(-len(windows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            gradients = _gradients(net, windows[rows], labels[rows], weight[rows])
            step += 1
            now = rate * (1 - step / (steps + 1))
            for p, g, (m, v) in zip(net.parameters(), gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def _gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted cross entropy, in the order of ``parameters``. Through max pooling
    they reach only the bytes where each filter responded most."""
    n = len(windows)
    pooled, where = net.pooled(windows)
    error = softmax(pooled @ net.out + net.out_bias)
    error[np.arange(n), labels] -= 1
    error *= (weight / n)[:, None]
    back = (error @ net.out.T) * (pooled > 0)
    embedding = np.zeros_like(net.embedding)
    filters, biases = [], []
    for k, (width, weights) in enumerate(zip(WIDTHS, net.filters, strict=True)):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        seen = windows[np.arange(n)[:, None, None], where[:, own, None] + np.arange(width)]
        patches = net.embedding[seen].reshape(n, FILTERS, -1)
        filters.append(np.einsum("nf,nfe->ef", back[:, own], patches).astype(np.float32))
        biases.append(back[:, own].sum(axis=0).astype(np.float32))
        np.add.at(embedding, seen, (back[:, own, None] * weights.T).reshape(n, FILTERS, width, EMBEDDING))
    return [embedding, *filters, *biases, (pooled.T @ error).astype(np.float32), error.sum(axis=0).astype(np.float32)]


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        rows_per_language: int = 1000) -> ByteNetwork | None:
    """Train on about ``rows_per_language`` texts of each label, chosen by a hash of the id.

    Only the windows taken reach the driver: at most 4 KB a text. None without labelled text.
    """
    known = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    buckets = 1 << 20
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(buckets, -(-buckets * rows_per_language // n)))])
    chosen = known.filter(F.pmod(F.xxhash64(id_col), F.lit(buckets)) < share[F.col(lang_col)])
    length = F.length(text_col)
    cuts = [F.substr(F.col(text_col), (length * k / WINDOWS_PER_TEXT).cast("int") + 1, F.lit(WINDOW))
            for k in range(WINDOWS_PER_TEXT)]
    rows = (chosen.select(F.col(lang_col), F.array_distinct(F.array(*cuts)).alias("cuts"))
            .limit(2 * rows_per_language * len(counts)).collect())
    languages = sorted(counts)
    pairs = sorted((cut.encode()[:WINDOW], r[0]) for r in rows for cut in r["cuts"] if cut)
    windows, _, _ = cut_windows([text for text, _ in pairs])
    return train(windows, np.array([languages.index(lang) for _, lang in pairs]), languages)


def predict(net: ByteNetwork | None, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (mean probability of that language over the text)."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            said: list[dict] = []
            for start in range(0, len(batch), 256):
                said += _classify(net, [t.as_buffer().to_pybytes() if t.is_valid else b""
                                        for t in batch[start:start + 256].cast(pa.binary())])
            yield pa.array(said, kind)

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predicted(text)).otherwise(unknown)


def _classify(net: ByteNetwork, texts: list[bytes]) -> list[dict]:
    windows, owner, filled = cut_windows(texts)
    total = np.zeros((len(texts), len(net.languages)))
    for start in range(0, len(windows), 256):
        rows = slice(start, start + 256)
        np.add.at(total, owner[rows], net.probabilities(windows[rows]) * filled[rows, None])
    total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
    return [{"lang_pred": net.languages[k], "score": float(min(1.0, row[k]))}
            for k, row in zip(total.argmax(axis=1), total, strict=True)]


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, chosen by a checksum of
    the id, is held out of training, so its labels measure accuracy."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    net = fit(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predict(net, F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")


def keep_identified(docs: DataFrame, wanted: Collection[str] | None = None, lang_col: str = "lang") -> DataFrame:
    """Keep documents with letters whose predicted language is ``wanted``, by default any that the labels name.

    Documents without a label get the predicted one; everything else stays as it is. Without any labelled text
    there is no network to ask: only texts without letters go, and no label is added."""
    net = fit(docs)
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    if net is None:
        if wanted is not None:
            raise ValueError("choosing languages needs labelled texts")
        return lettered
    found = predict(net, F.col("text"))["lang_pred"]
    kept = lettered if wanted is None else lettered.filter(found.isin(list(wanted)))
    return kept.withColumn(lang_col, F.coalesce(lang_col, found))
