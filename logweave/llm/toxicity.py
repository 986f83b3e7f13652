"""Toxicity by a bidirectional gated recurrent network with attention pooling.

The network reads words.  A word's input is the sum of embeddings of the word
itself and of its characters (its first three, four and five bytes and its last
three).  Two gated recurrent layers read a window in both directions, attention
weighs their states into one vector, and a logistic unit scores it.  A text is
cut into windows that overlap by half; its score is that of its worst window.

Labels belong to whole texts, so training lets each text's worst window stand
for it.  At most ``per_class`` labelled texts of each class are used; every text
is scored whole.  NULL texts, and texts without letters, are one empty window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.text_arrays import LOWER, SpanHasher, labelled_sample, text_blocks, word_spans

WINDOW = 32
INPUTS = 5

# Inputs are hashed to BUCKETS; those seen in MIN_TEXTS training texts or more
# (at most EMBEDDED of them, the commonest first) get an embedding, others none.
BUCKETS = 1 << 20
MIN_TEXTS = 3
EMBEDDED = 1 << 15
EMBEDDING = 8
HIDDEN = 6

# Letters and all bytes of non-ASCII characters make words.
IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])

Weights = dict[str, np.ndarray]


def word_inputs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word's inputs, [words, INPUTS], and the number of words per text."""
    starts, ends, texts = word_spans(IS_LETTER[data], bounds)
    hashes = SpanHasher(LOWER[data])
    spans = [(starts, ends)] + [(starts, np.minimum(starts + n, ends)) for n in (3, 4, 5)] + [(np.maximum(ends - 3, starts), ends)]
    rows = [(hashes(a, b) + np.uint64(i * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD1B54A32D192ED03) >> np.uint64(44)
            for i, (a, b) in enumerate(spans)]
    return np.stack(rows, axis=1).astype(np.uint32), np.bincount(texts, minlength=len(bounds) - 1)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of each window; every text has at least one."""
    per_text = np.maximum(1, -(-(counts - WINDOW // 2) // (WINDOW // 2)))
    text = np.repeat(np.arange(len(counts)), per_text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = within * (WINDOW // 2)
    length = np.minimum(WINDOW, counts[text] - start)
    return start + (np.cumsum(counts) - counts)[text], length, text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def new_weights(random: np.random.Generator) -> Weights:
    shapes = {
        "embed": (EMBEDDED, EMBEDDING), "in0": (EMBEDDING, 3 * HIDDEN), "in1": (EMBEDDING, 3 * HIDDEN),
        "back0": (HIDDEN, 3 * HIDDEN), "back1": (HIDDEN, 3 * HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,)}
    weights = {k: (random.normal(size=s) * (0.1 if k == "embed" else 0.4)).astype(np.float32) for k, s in shapes.items()}
    return weights | {"bias0": np.zeros(3 * HIDDEN, np.float32), "bias1": np.zeros(3 * HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}


def forward(weights: Weights, rows: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Logits of windows given as rows of ``embed`` [WINDOW, windows, INPUTS].

    ``mask`` [WINDOW, windows] is 0 behind a window's end.  ``keep`` also
    returns what the backward pass needs.
    """
    steps, size = mask.shape
    inputs = weights["embed"][rows[..., 0]]
    for i in range(1, INPUTS):
        inputs += weights["embed"][rows[..., i]]
    states = np.zeros((2, steps, size, HIDDEN), np.float32)
    tape: dict = {"inputs": inputs, "states": states, "gates": [{}, {}]}
    for way in (0, 1):
        gates = inputs.reshape(-1, EMBEDDING) @ weights[f"in{way}"] + weights[f"bias{way}"]
        gates = gates.reshape(steps, size, 3 * HIDDEN)
        state = np.zeros((size, HIDDEN), np.float32)
        for t in range(steps) if way == 0 else reversed(range(steps)):
            fed = state @ weights[f"back{way}"]
            both = sigmoid(gates[t, :, : 2 * HIDDEN] + fed[:, : 2 * HIDDEN])
            reset, stay = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN:] + reset * fed[:, 2 * HIDDEN:])
            if keep:
                tape["gates"][way][t] = state, reset, stay, new, fed[:, 2 * HIDDEN:]
            state = state + (mask[t] [:, None] * (1 - stay)) * (new - state)
            states[way, t] = state
    scores = states[0] @ weights["attend"][:HIDDEN] + states[1] @ weights["attend"][HIDDEN:]
    scores = np.where(mask > 0, scores, np.float32(-1e9))
    share = np.exp(scores - scores.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.concatenate([np.einsum("tb,tbh->bh", share, states[way]) for way in (0, 1)], axis=1)
    tape |= {"share": share, "pooled": pooled}
    return pooled @ weights["out"] + weights["bias"], tape


def backward(weights: Weights, rows: np.ndarray, mask: np.ndarray, tape: dict, error: np.ndarray) -> Weights:
    """Gradients of the loss whose derivative by the logits is ``error``."""
    grads = {k: np.zeros_like(v) for k, v in weights.items()}
    share, pooled = tape["share"], tape["pooled"]
    grads["out"], grads["bias"] = pooled.T @ error, error.sum(keepdims=True)
    by_pooled = error[:, None] * weights["out"]
    by_share = sum(np.einsum("tbh,bh->tb", tape["states"][way], by_pooled[:, way * HIDDEN:(way + 1) * HIDDEN]) for way in (0, 1))
    by_score = share * (by_share - (share * by_share).sum(axis=0))
    by_inputs = np.zeros_like(tape["inputs"])
    for way in (0, 1):
        part = slice(way * HIDDEN, (way + 1) * HIDDEN)
        states, back = tape["states"][way], weights[f"back{way}"]
        grads["attend"][part] = np.einsum("tb,tbh->h", by_score, states)
        by_states = share[..., None] * by_pooled[:, part] + by_score[..., None] * weights["attend"][part]
        by_gates = np.zeros((*mask.shape, 3 * HIDDEN), np.float32)
        carried = np.zeros_like(by_states[0])
        for t in reversed(range(len(mask))) if way == 0 else range(len(mask)):
            state, reset, stay, new, fed = tape["gates"][way][t]
            total = by_states[t] + carried
            moved = total * mask[t][:, None]
            by_new = moved * (1 - stay) * (1 - new * new)
            by_fed = by_new * reset
            by_both = np.concatenate([by_new * fed * reset * (1 - reset), moved * (state - new) * stay * (1 - stay)], axis=1)
            by_gates[t] = np.concatenate([by_both, by_new], axis=1)
            into = np.concatenate([by_both, by_fed], axis=1)
            grads[f"back{way}"] += state.T @ into
            carried = total - moved * (1 - stay) + into @ back.T
        flat = by_gates.reshape(-1, 3 * HIDDEN)
        grads[f"in{way}"], grads[f"bias{way}"] = tape["inputs"].reshape(-1, EMBEDDING).T @ flat, flat.sum(axis=0)
        by_inputs += (flat @ weights[f"in{way}"].T).reshape(by_inputs.shape)
    by_inputs *= mask[..., None]
    for i in range(INPUTS):
        np.add.at(grads["embed"], rows[..., i].ravel(), by_inputs.reshape(-1, EMBEDDING))
    grads["embed"][0] = 0  # row 0 stands for inputs without an embedding
    return grads


def known_inputs(rows: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every bucket its row in ``embed``, 0 for inputs that too few texts have;
    for every row how much more often toxic texts have the input, in standard deviations."""
    text = np.repeat(np.arange(len(counts)), counts)
    pairs = np.unique(text[:, None] * BUCKETS + rows)
    toxic = np.bincount(pairs % BUCKETS, weights=labels[pairs // BUCKETS], minlength=BUCKETS)
    seen = np.bincount(pairs % BUCKETS, minlength=BUCKETS)
    common = np.argsort(-seen, kind="stable")[: EMBEDDED - 1]
    common = common[seen[common] >= MIN_TEXTS]
    table = np.zeros(BUCKETS, np.int32)
    table[common] = np.arange(1, len(common) + 1)
    share, excess = labels.mean(), np.zeros(EMBEDDED, np.float32)
    excess[1: len(common) + 1] = (toxic[common] - share * seen[common]) / np.sqrt(share * (1 - share) * seen[common])
    return table, excess


def take(rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inputs and mask of windows, time first."""
    steps = np.arange(WINDOW)[:, None]
    mask = steps < lengths
    padded = rows if len(rows) else np.zeros((1, INPUTS), np.int32)
    return padded[np.where(mask, starts + steps, 0)], mask.astype(np.float32)


def logits(weights: Weights, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int = 2048) -> np.ndarray:
    parts = [forward(weights, *take(rows, starts[i: i + size], lengths[i: i + size]))[0] for i in range(0, len(starts), size)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def fit(rows: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.01, batch: int = 128) -> Weights:
    """Train on texts given by their word inputs, word counts and labels (Adam)."""
    random = np.random.default_rng(11)
    weights, known = new_weights(random), np.zeros(BUCKETS, np.int32)
    if len(labels) == 0 or labels.min() == labels.max():
        share = labels.mean() if len(labels) else 0.0
        weights["out"][:], weights["bias"][:] = 0, np.log((share + 0.01) / (1.01 - share))
        return weights | {"known": known}
    known, excess = known_inputs(rows, counts, labels)
    rows = known[rows]
    weights["embed"][:, 0] = np.clip(excess / 5, -2, 2)
    weights["embed"][0] = 0
    starts, lengths, text = windows(counts)
    first = np.searchsorted(text, np.arange(len(counts)))
    sums = np.append(0, np.cumsum(np.maximum(excess[rows].max(axis=1) - 3, 0)))
    hinted = sums[starts + lengths] - sums[starts]
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    step = 0
    epochs = max(14, steps * batch // (2 * len(counts)))
    for epoch in range(epochs):
        # Before anything is learned, the window richest in toxic texts' inputs is the worst.
        worst = hinted if epoch < 2 else logits(weights, rows, starts, lengths)
        order = np.lexsort((-worst, text))
        anywhere = first + (random.random(len(counts)) * np.bincount(text)).astype(int)
        picked = random.permutation(np.concatenate([order[first], anywhere[labels == 0]]))
        for i in range(0, len(picked), batch):
            part = picked[i: i + batch]
            inputs, mask = take(rows, starts[part], lengths[part])
            found, tape = forward(weights, inputs, mask, keep=True)
            goal = labels[text[part]]
            error = ((sigmoid(found) - goal) * balance[text[part]] / len(part)).astype(np.float32)
            step += 1
            for k, grad in backward(weights, inputs, mask, tape, error).items():
                mean[k] += 0.1 * (grad - mean[k])
                square[k] += 0.01 * (grad * grad - square[k])
                weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return weights | {"known": known}


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> Weights:
    """Train on documents (doc_id, text) with labels (doc_id, label 1 for toxic texts)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                rows, counts = word_inputs(data, bounds)
                parts = [part.tobytes() for part in np.split(rows, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(counts)), pa.array(parts, pa.binary())], names=["label", "rows"])

    sample = labelled_sample(docs, labels, per_class).select(F.col("label").cast("int"), "text")
    found = sorted((r.label, bytes(r.rows)) for r in sample.mapInArrow(extract, "label int, rows binary").collect())
    texts = [np.frombuffer(rows, np.uint32).reshape(-1, INPUTS) for _, rows in found]
    rows = np.concatenate(texts) if texts else np.zeros((0, INPUTS), np.uint32)
    return fit(rows, np.array([len(t) for t in texts], int), np.array([label for label, _ in found], np.float32))


def score(docs: DataFrame, weights: Weights) -> DataFrame:
    """(doc_id, score) of every document; higher scores mean more toxic texts."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                rows, counts = word_inputs(data, bounds)
                starts, lengths, text = windows(counts)
                found = logits(shared.value, shared.value["known"][rows], starts, lengths)
                worst = np.maximum.reduceat(found, np.searchsorted(text, np.arange(len(counts))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(counts)), pa.array(sigmoid(worst).astype(float))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double")
