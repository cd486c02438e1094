"""Toxicity scores from a small recurrent network over windows of words.

A gated recurrent network reads each window in both directions.  A word enters
as its own vector, if the labelled texts hold it often enough, beside the mean
of its characters' vectors.  Attention pools the states of a window, and a text
scores as its most toxic window; overlapping windows cover it whole.  Training
therefore follows each labelled text's highest window.  Everything is numpy:
training runs on a bounded sample of labelled texts, scoring inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.deploy import ship_to_executors
from tributary.llm.words import hashed_words, in_bounded_slices, text_bytes

WINDOW = 32
STRIDE = 24
STATES = 8
WORD_SIZE = 6
CHAR_SIZE = 4
MIN_TEXTS = 3
MAX_LABELLED = 4000
MAX_EPOCHS = 30
STEPS = 240


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Windows:
    """Overlapping windows of a column of texts, as indexes of its distinct words."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray) -> None:
        words = hashed_words(texts)
        data, _ = text_bytes(texts)
        distinct, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(vocabulary, distinct), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == distinct if len(vocabulary) else np.zeros(len(distinct), bool)
        self.word = np.concatenate([[0], np.where(known, at + 1, 0)])  # 0: no or an unknown word
        lengths = words.ends[first] - words.starts[first]
        self.spelled = (np.repeat(np.arange(len(distinct)) + 1, lengths), data[
            np.repeat(words.starts[first] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        ])
        self.lengths = np.maximum(np.concatenate([[1], lengths]), 1)
        sizes = np.diff(words.bounds)
        counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
        self.rows = np.repeat(np.arange(len(sizes)), counts)
        self.begins = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(int) if len(counts) else np.zeros(0, int)
        nth = np.arange(len(self.rows)) - self.begins[self.rows]
        at = (words.bounds[self.rows] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < words.bounds[self.rows + 1][:, None]
        numbers = np.append(back + 1, 0)
        self.index = np.where(inside, numbers[np.minimum(at, len(back))], 0)


class Network:
    """Parameters, scoring and training."""

    def __init__(self, vocabulary: np.ndarray, lean: np.ndarray) -> None:
        """``lean``: how much more often toxic texts hold each word, as log odds."""
        chance = np.random.default_rng(0)
        normal = lambda *shape: (chance.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary = vocabulary
        self.p = {"words": 0.1 * normal(len(vocabulary) + 1, WORD_SIZE), "chars": normal(256, CHAR_SIZE)}
        self.p["words"][1:, 0] = lean
        for way in "fb":
            self.p |= {way + "in": normal(WORD_SIZE + CHAR_SIZE, 3 * STATES), way + "bias": np.zeros(3 * STATES, np.float32),
                       way + "state": normal(STATES, 3 * STATES)}
        self.p |= {"attend": normal(2 * STATES), "out": normal(2 * STATES), "bias": np.array([-2], np.float32)}

    def _inputs(self, windows: Windows) -> np.ndarray:
        """A vector for each distinct word: its own beside the mean of its characters'."""
        owner, chars = windows.spelled
        sums = np.stack([
            np.bincount(owner, column[chars], minlength=len(windows.word)) for column in self.p["chars"].T
        ], axis=1) / windows.lengths[:, None]
        return np.concatenate([self.p["words"][windows.word], sums.astype(np.float32)], axis=1)

    def _read(self, way: str, gates: np.ndarray, index: np.ndarray, trace: list | None) -> np.ndarray:
        """States after each word, reading forwards or backwards."""
        state = np.zeros((len(index), STATES), np.float32)
        states = np.empty((WINDOW, len(index), STATES), np.float32)
        for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
            given, kept = gates[index[:, t]], state @ self.p[way + "state"]
            both = _sigmoid(given[:, : 2 * STATES] + kept[:, : 2 * STATES])
            update, reset = both[:, :STATES], both[:, STATES:]
            new = np.tanh(given[:, 2 * STATES:] + reset * kept[:, 2 * STATES:])
            if trace is not None:
                trace.append((t, state, update, reset, new, kept[:, 2 * STATES:]))
            state = state + update * (new - state)
            states[t] = state
        return states

    def logits(self, inputs: np.ndarray, index: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """A logit for each window."""
        states = np.concatenate([
            self._read(way, inputs @ self.p[way + "in"] + self.p[way + "bias"], index,
                       None if traces is None else traces.setdefault(way, []))
            for way in "fb"
        ], axis=2)
        attention = np.where(index.T > 0, states @ self.p["attend"], -30)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        if traces is not None:
            traces |= {"states": states, "attention": attention, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text's highest window."""
        windows = Windows(texts, self.vocabulary)
        if not len(windows.begins):
            return np.zeros(0)
        return np.maximum.reduceat(_sigmoid(self.logits(self._inputs(windows), windows.index)), windows.begins).astype(float)

    def _gradients(self, windows: Windows, index: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, traces = self.p, {}
        inputs = self._inputs(windows)
        error = ((_sigmoid(self.logits(inputs, index, traces)) - labels) / len(labels)).astype(np.float32)
        states, attention, pooled = traces["states"], traces["attention"], traces["pooled"]
        slopes = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_attention = attention * (np.einsum("nh,tnh->tn", d_pooled, states) - (d_pooled * pooled).sum(axis=1))
        slopes["attend"] = np.einsum("tn,tnh->h", d_attention, states)
        d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * p["attend"]
        d_inputs = np.zeros_like(inputs)
        for way, part in (("f", slice(0, STATES)), ("b", slice(STATES, None))):
            d_state, d_gates = np.zeros((len(index), STATES), np.float32), np.zeros((len(inputs), 3 * STATES), np.float32)
            slopes[way + "state"] = np.zeros_like(p[way + "state"])
            for t, before, update, reset, new, kept in reversed(traces[way]):
                d_state = d_state + d_states[t][:, part]
                d_new = d_state * update * (1 - new**2)
                d_update = d_state * (new - before) * update * (1 - update)
                d_reset = d_new * kept * reset * (1 - reset)
                d_kept = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                slopes[way + "state"] += before.T @ d_kept
                np.add.at(d_gates, index[:, t], np.concatenate([d_update, d_reset, d_new], axis=1))
                d_state = d_state * (1 - update) + d_kept @ p[way + "state"].T
            slopes[way + "in"], slopes[way + "bias"] = inputs.T @ d_gates, d_gates.sum(axis=0)
            d_inputs += d_gates @ p[way + "in"].T
        slopes["words"] = np.zeros_like(p["words"])
        np.add.at(slopes["words"], windows.word, d_inputs[:, :WORD_SIZE])
        slopes["words"][0] = 0
        owner, chars = windows.spelled
        by_char = (d_inputs[:, WORD_SIZE:] / windows.lengths[:, None])[owner]
        slopes["chars"] = np.stack([np.bincount(chars, column, minlength=256) for column in by_char.T], axis=1)
        return slopes

    def train(self, texts: pa.Array, labels: np.ndarray, batch: int = 100) -> None:
        """Adam steps on the highest window of each text."""
        parts = [(Windows(texts[i:i + batch], self.vocabulary), labels[i:i + batch]) for i in range(0, len(texts), batch)]
        mean = {name: np.zeros_like(value) for name, value in self.p.items()}
        spread = {name: np.zeros_like(value) for name, value in self.p.items()}
        step = 0
        for _ in range(min(MAX_EPOCHS, 1 + STEPS // max(len(parts), 1))):
            for windows, wanted in parts:
                logits = self.logits(self._inputs(windows), windows.index)
                order = np.lexsort((logits, windows.rows))
                highest = order[np.append(windows.begins[1:], len(order)) - 1]
                step += 1
                for name, slope in self._gradients(windows, windows.index[highest], wanted).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    spread[name] += 0.01 * (slope**2 - spread[name])
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
                    self.p[name] -= (0.01 * change).astype(np.float32)


def fitted(texts: pa.Array, labels: np.ndarray) -> Network:
    """A network trained on labelled texts; without both labels it stays as it began."""
    held, marks, at = [], [], 0  # each text's distinct words, and its label beside each
    for part in in_bounded_slices(pa.record_batch([texts], ["text"]), 0):
        words = hashed_words(part.column(0))
        for row, (start, end) in enumerate(zip(words.bounds, words.bounds[1:]), at):
            held.append(np.unique(words.hashes[start:end]))
            marks.append(np.full(len(held[-1]), labels[row]))
        at += part.num_rows
    vocabulary, back, texts_with = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    toxic_with = np.bincount(back, np.concatenate(marks), minlength=len(vocabulary))
    often = texts_with >= MIN_TEXTS
    toxic, clean = toxic_with[often], (texts_with - toxic_with)[often]
    lean = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
    network = Network(vocabulary[often], lean.astype(np.float32))
    if 0 < labels.sum() < len(labels):
        network.train(texts, labels)
    return network


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, ``held_out`` and ``score`` from 0 to 1 of every whole text.

    ``labels`` has an id and a 0 or 1; ``held_out`` is an SQL condition on
    ``id`` whose rows never train.  At most ``MAX_LABELLED`` labelled texts,
    chosen by a hash of their id, train the network.  A null or empty text is
    a single empty window.  Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    docs = docs.withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    labels = labels.toDF("id", "label").where("label IS NOT NULL").where(~F.expr(held_out))
    chosen = labels.orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    sample = docs.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "text").limit(MAX_LABELLED).toArrow()
    network = fitted(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float32)) if len(sample) else \
        Network(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    shared = spark.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_bounded_slices(batch, 1):
                columns = [part.column(0), part.column(2), pa.array(shared.value.scores(part.column(1)))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "held_out", "score"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, held_out boolean, score double")
