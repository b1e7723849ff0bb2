"""Language identification with a small convolutional network over bytes.

Text is cut into windows of fixed length.  Filters of several widths slide
over each window, the strongest response of every filter is kept, and a
softmax layer turns those into language probabilities.  A document's
probabilities are the mean over all its windows, weighted by their letters.

Bytes are folded to 64 classes (letters without case, marks, and the low bits
of non-ASCII bytes), so that a filter's response to two neighbouring bytes is
one row of a table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
CLASSES = 64
UNKNOWN = "und"


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 1, dtype=np.uint16)          # marks, digits and controls
    classes[[9, 10, 11, 12, 13, 32]] = 2                # white space
    for i in range(26):
        classes[[65 + i, 97 + i]] = 3 + i
    classes[128:] = 32 + np.arange(128) % 32            # parts of non-ASCII letters
    return classes


BYTE_CLASSES = _byte_classes()                          # class 0 pads short windows


def windows(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` byte classes."""
    raw = BYTE_CLASSES[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
    rows = max(1, -(-len(raw) // WINDOW))
    out = np.zeros(rows * WINDOW, dtype=np.uint16)
    out[:len(raw)] = raw
    return out.reshape(rows, WINDOW)


@dataclass
class ByteConvNet:
    """Filter weights by width, shape (width, classes, filters), and the output layer."""
    labels: list[str]
    filters: dict[int, np.ndarray] = field(default_factory=dict)
    out: np.ndarray | None = None
    bias: np.ndarray | None = None

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """The filters' responses to every two neighbouring classes."""
        return {width: [(w[i][:, None] + w[i + 1][None]).reshape(-1, FILTERS) for i in range(0, width - 1, 2)]
                for width, w in self.filters.items()}

    def pooled(self, x: np.ndarray, tables: dict[int, list[np.ndarray]], where: bool = False):
        """The strongest response of each filter, and at which position."""
        pairs = x[:, :-1] * np.uint16(CLASSES) + x[:, 1:]
        strongest, places = [], []
        for width, w in self.filters.items():
            last = x.shape[1] - width + 1
            total = tables[width][0].take(pairs[:, :last], axis=0)
            for i, table in enumerate(tables[width][1:], 1):
                total += table.take(pairs[:, 2 * i:2 * i + last], axis=0)
            if width % 2:
                total += w[-1].take(x[:, width - 1:width - 1 + last], axis=0)
            if where:
                places.append(total.argmax(axis=1))
            strongest.append(total.max(axis=1))
        pooled = np.maximum(np.concatenate(strongest, axis=1), 0)
        return (pooled, places) if where else pooled

    def predict(self, text: str | None, tables: dict[int, list[np.ndarray]]) -> tuple[str | None, float]:
        """The language of a whole text and its probability; ``tables`` are the network's ``pair_tables``."""
        if text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if not self.labels:
            return None, 0.0
        x = windows(text)
        total = np.zeros(len(self.labels))
        for i in range(0, len(x), 16):
            part = x[i:i + 16]
            letters = (part > 2).sum(axis=1)
            total += letters @ _softmax(self.pooled(part, tables) @ self.out + self.bias)
        total = total / total.sum() if total.sum() else np.full(len(total), 1 / len(total))
        best = int(total.argmax())
        return self.labels[best], float(total[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[str], langs: list[str], epochs: int = 6, batch: int = 64,
        rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Train on labelled snippets by gradient descent with Adam steps."""
    labels = sorted(set(langs))
    rng = np.random.default_rng(seed)
    net = ByteConvNet(labels)
    net.filters = {w: rng.normal(0, 0.1, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS}
    net.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
    net.bias = np.zeros(len(labels), dtype=np.float32)
    if len(labels) < 2:
        return net
    parts = [windows(t) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat([labels.index(lang) for lang in langs], [len(p) for p in parts])
    weights = [*net.filters.values(), net.out, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            rows = order[start:start + batch]
            own = x[rows]
            pooled, places = net.pooled(own, net.pair_tables(), where=True)
            error = _softmax(pooled @ net.out + net.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out.T) * (pooled > 0)
            grads = []
            for k, (width, at) in enumerate(zip(WIDTHS, places)):
                grad = np.zeros_like(net.filters[width])
                share = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(width):
                    seen = np.take_along_axis(own, at + i, axis=1)
                    np.add.at(grad[i], (seen, np.arange(FILTERS)), share)
                grads.append(grad)
            grads += [pooled.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, (m, v) in zip(weights, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, usable: Column, sample_docs: int = 2_000, snippets: int = 4) -> ByteConvNet:
    """Fit the network on a bounded sample of labelled documents.

    Of the rows where ``usable`` holds and text and ``lang`` are set, the
    ``sample_docs`` with the smallest hash of their id are taken, each with
    ``snippets`` pieces spread evenly over its text.  Without any such row the
    network knows no language and predicts null.
    """
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    cuts = F.array(*[F.substring("text", (room * i / max(1, snippets - 1)).cast("int") + 1, F.lit(WINDOW))
                     for i in range(snippets)])
    place = F.xxhash64("doc_id")
    labelled = docs.where(usable & F.col("lang").isNotNull())
    # Twice the rows needed lie below this hash, so that texts are cut for few others.
    share = min(1.0, 2 * sample_docs / max(1, labelled.count()))
    highest = min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63)
    rows = (labelled.where((place <= highest) & F.col("text").isNotNull())
            .select("lang", cuts.alias("cuts"), place.alias("place"))
            .orderBy("place", "lang", "cuts").limit(sample_docs).collect())
    pairs = [(cut, row["lang"]) for row in rows for cut in row["cuts"] if any(map(str.isalpha, cut))]
    return fit([p[0] for p in pairs], [p[1] for p in pairs])


def identify(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A null text, or one without a letter, gives ``und`` with score 0.  Only the
    text is read.
    """
    model = docs.sparkSession.sparkContext.broadcast(net)

    def convert(batches):
        tables = model.value.pair_tables()
        for batch in batches:
            found = [model.value.predict(text, tables) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        convert, "doc_id long, lang_pred string, score double")
