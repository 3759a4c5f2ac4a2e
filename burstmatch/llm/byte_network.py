"""Document quality by a small convolutional network on bytes.

A text is cut into overlapping chunks that together cover all of it. In each
chunk every learned filter slides over the bytes and keeps its strongest
response; two dense layers turn these responses into the chunk's logit. The mean
over a document's chunks gives its probability.

The network is trained in one task, on a bounded sample of chunks from labelled
documents. Scoring runs in Arrow batches on the executors.
"""

from __future__ import annotations

import dataclasses
import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, STEP = 512, 448  # bytes in a chunk, and from one chunk's start to the next
WIDTH, STRIDE, DEPTH, FILTERS, HIDDEN = 8, 2, 8, 48, 16
_BLOCK = 64  # chunks that go through the filters at once


@dataclasses.dataclass(frozen=True)
class ByteNetwork:
    """The learned weights. ``bytes_`` has a vector for each byte value and,
    last, one for padding."""

    bytes_: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def chunks(text: str | None) -> np.ndarray:
    """The chunks of a text as rows of byte values, the last one padded with
    256. A null or empty text is one chunk of padding."""
    own = np.frombuffer((text or "").encode(), np.uint8)
    n = 1 + max(0, -(-(len(own) - CHUNK) // STEP))
    padded = np.full((n - 1) * STEP + CHUNK, 256, np.int16)
    padded[:len(own)] = own
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def _windows(net: ByteNetwork, block: np.ndarray) -> np.ndarray:
    """The stretches of ``WIDTH`` bytes that begin at every ``STRIDE``-th byte
    of each chunk, as vectors."""
    vectors = net.bytes_[block].reshape(len(block), CHUNK * DEPTH)
    return np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * DEPTH, axis=1)[:, ::STRIDE * DEPTH]


def _strongest(net: ByteNetwork, windows: np.ndarray) -> np.ndarray:
    """The response of each filter to each stretch."""
    n, places, size = windows.shape
    return (windows.reshape(n * places, size) @ net.filters).reshape(n, places, FILTERS)


def _fill(block: np.ndarray) -> np.ndarray:
    """How full each chunk is: few responses mean little in a short text."""
    return (np.log2(1 + (block != 256).sum(axis=1, keepdims=True)) / 9).astype(np.float32)


def chunk_logits(net: ByteNetwork, block: np.ndarray) -> np.ndarray:
    """The logit of each chunk."""
    logits = []
    for at in range(0, len(block), _BLOCK):
        pooled = _strongest(net, _windows(net, block[at:at + _BLOCK])).max(axis=1)
        pooled = np.hstack([np.maximum(pooled + net.filter_bias, 0), _fill(block[at:at + _BLOCK])])
        hidden = np.maximum(pooled @ net.dense + net.dense_bias, 0)
        logits.append(hidden @ net.out + net.out_bias[0])
    return np.concatenate(logits)


def _first_network(rng: np.random.Generator) -> ByteNetwork:
    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * np.sqrt(2 / shape[0])).astype(np.float32)

    vectors = rng.standard_normal((257, DEPTH)).astype(np.float32) * 0.5
    vectors[256] = 0
    return ByteNetwork(vectors, draw(WIDTH * DEPTH, FILTERS), np.zeros(FILTERS, np.float32),
                       draw(FILTERS + 1, HIDDEN), np.zeros(HIDDEN, np.float32),
                       draw(HIDDEN), np.zeros(1, np.float32))


def _gradients(net: ByteNetwork, block: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss, in the order of the fields."""
    windows = _windows(net, block)
    responses = _strongest(net, windows)
    at = responses.argmax(axis=1)
    rows = np.arange(len(block))[:, None]
    pooled = responses[rows, at, np.arange(FILTERS)] + net.filter_bias
    kept = np.hstack([np.maximum(pooled, 0), _fill(block)])
    before = kept @ net.dense + net.dense_bias
    hidden = np.maximum(before, 0)
    z = np.clip(hidden @ net.out + net.out_bias[0], -30, 30)
    d_z = ((1 / (1 + np.exp(-z)) - label) * weight / len(block)).astype(np.float32)
    d_before = np.outer(d_z, net.out) * (before > 0)
    d_pooled = (d_before @ net.dense[:FILTERS].T) * (pooled > 0)
    chosen = windows[rows, at]  # chunk, filter, stretch
    d_bytes = np.zeros_like(net.bytes_)
    values = block[rows[:, :, None], STRIDE * at[:, :, None] + np.arange(WIDTH)]
    np.add.at(d_bytes, values.ravel(), (d_pooled[:, :, None] * net.filters.T).reshape(-1, DEPTH))
    d_bytes[256] = 0
    return [d_bytes, np.einsum("cf,cfs->sf", d_pooled, chosen), d_pooled.sum(0), kept.T @ d_before,
            d_before.sum(0), hidden.T @ d_z, d_z.sum(keepdims=True)]


def fit_network(block: np.ndarray, label: np.ndarray, steps: int = 800, batch: int = 128,
                rate: float = 0.004, seed: int = 1) -> ByteNetwork:
    """Trains on chunks and the labels of their documents, with Adam and with
    both labels weighing the same. Equal input gives an equal network."""
    rng = np.random.default_rng(seed)
    short = (rng.random(len(block)) < 0.03) & (label > 0)  # few good texts are short
    ends = np.where(short, np.exp(rng.uniform(1.5, np.log(CHUNK), len(block))), CHUNK)
    block = np.where(np.arange(CHUNK) < ends[:, None], block, 256)
    net = _first_network(rng)
    values = [np.array(getattr(net, f.name)) for f in dataclasses.fields(net)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    weight = np.where(label > 0, 0.5 / share, 0.5 / (1 - share))
    order = np.concatenate([rng.permutation(len(block)) for _ in range(-(-steps * batch // len(block)))])
    for step in range(1, steps + 1):
        own = order[(step - 1) * batch:step * batch]
        now = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for i, g in enumerate(_gradients(ByteNetwork(*values), block[own], label[own], weight[own])):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-7)
            values[i] = (values[i] - now * move).astype(np.float32)
    return ByteNetwork(*values)


def train_byte_network(docs: DataFrame, labels: DataFrame, max_per_class: int = 4000, chunks_per_document: int = 4,
                       steps: int = 800, text: str = "text", key: str = "doc_id",
                       label: str = "quality") -> ByteNetwork | None:
    """Learns a network from the documents that ``labels`` marks 0 or 1.

    At most ``max_per_class`` documents of each class are used, chosen by a hash
    of their key, and ``chunks_per_document`` chunks of each, evenly spread; so
    training fits one task at every input size. A key with several labels counts
    as 0 if one says so. Null keys, labels and texts are ignored. Without any
    labelled text there is no network, and the result is ``None``.
    """
    marked = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("of")).agg((F.min(label) > 0).cast("int").alias("label")))
    order = F.xxhash64(F.col("of").cast("string"), F.lit("quality"))
    sample = marked.where("label = 1").orderBy(order, "of").limit(max_per_class).union(
        marked.where("label = 0").orderBy(order, "of").limit(max_per_class))
    rows = (docs.select(F.col(key).alias("of"), F.col(text).alias("text")).where(F.col("text").isNotNull())
            .join(sample, "of").select("label", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(y, block[i].tobytes()) for y, t in zip(*(c.to_pylist() for c in batch.columns))
                   for block in [chunks(t)]
                   for i in sorted({k * len(block) // chunks_per_document for k in range(chunks_per_document)})]
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in own], pa.int32()),
                                              pa.array([o[1] for o in own], pa.binary())], ["label", "chunk"])

    def train(table: pa.Table) -> pa.Table:
        own = sorted(zip(table["chunk"].to_pylist(), table["label"].to_pylist()))
        block = np.frombuffer(b"".join(o[0] for o in own), np.int16).reshape(-1, CHUNK)
        net = fit_network(block, np.array([o[1] for o in own], float), steps)
        file = io.BytesIO()
        np.savez(file, **dataclasses.asdict(net))
        return pa.table({"network": pa.array([file.getvalue()], pa.binary())})

    found = (rows.mapInArrow(cut, "label int, chunk binary").groupBy()
             .applyInArrow(train, "network binary").collect())
    if not found:
        return None
    with np.load(io.BytesIO(found[0].network)) as file:
        return ByteNetwork(**file)


def probabilities(net: ByteNetwork, texts: Sequence[str | None]) -> np.ndarray:
    """The probability of label 1 for each text."""
    sums, sizes = np.zeros(len(texts)), np.zeros(len(texts), int)
    waiting: list[np.ndarray] = []
    first = 0
    for i, text in enumerate(texts):
        waiting.append(chunks(text))
        sizes[i] = len(waiting[-1])
        if i + 1 == len(texts) or sizes[first:i + 1].sum() >= 8 * _BLOCK:
            own = np.repeat(np.arange(first, i + 1), sizes[first:i + 1])
            sums += np.bincount(own, chunk_logits(net, np.concatenate(waiting)), len(texts))
            waiting, first = [], i + 1
    return 1 / (1 + np.exp(-np.clip(sums / np.maximum(sizes, 1), -30, 30)))


def score_quality(docs: DataFrame, net: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` with a column ``quality_score`` between 0 and 1, higher where
    label 1 is likelier. Whole texts are read, of any length; a null text counts
    as an empty one, and both get a score. Without a network every score is 0.5.
    Other columns are returned as they are; a former ``quality_score`` is replaced."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        return pd.Series(probabilities(net, texts.tolist()))

    return docs.withColumn("quality_score", F.lit(0.5) if net is None else score(F.col(text)))
