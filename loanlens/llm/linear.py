"""Sparse linear classification of texts: hashed features and a multinomial logistic model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm.words import mapped_bytes

FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
#: Text that is turned into n-grams at once.
NGRAM_BYTES = 1 << 20


def ngram_features(texts: pa.Array, table: bytes, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of 1 to ``longest`` characters; those of text ``i`` stand at ``starts[i]:starts[i + 1]``."""
    data, _ = mapped_bytes(texts, table)
    points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    count = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    end = np.cumsum(count)
    ids = np.zeros((len(points), longest), np.int32)
    value = np.zeros(len(points), np.uint32)
    for n in range(longest):
        value = value * np.uint32(0x9E3779B1)
        value[:len(points) - n] += points[n:] + np.uint32(n + 1)
        ids[:, n] = (value * np.uint32(0x85EBCA6B)) >> np.uint32(32 - FEATURE_BITS)
        for short in range(1, n + 1):  # n-grams that would run into the next text repeat the single character
            at = end[count >= short] - short
            ids[at, n] = ids[at, 0]
    return ids.ravel(), np.concatenate([[0], end]) * longest


def distinct_features(ids: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct features and how often it has them."""
    return [np.unique(ids[a:b], return_counts=True) for a, b in zip(starts, starts[1:])]


def feature_sums(weights: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's sum of its features' weights, by class, divided by the number of features."""
    total = np.zeros((len(starts) - 1, weights.shape[1]))
    for k in range(weights.shape[1]):
        running = np.concatenate([[0.0], np.cumsum(np.ascontiguousarray(weights[:, k])[ids], dtype=np.float64)])
        total[:, k] = running[starts[1:]] - running[starts[:-1]]
    return total / np.maximum(np.diff(starts), 1)[:, None]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Example:
    ids: np.ndarray
    values: np.ndarray
    label: int


def train_ftrl(examples: list[Example], classes: int, l1: float, l2: float, rate: float = 0.5, beta: float = 1.0,
               passes: int = 3, seed: int = 0) -> np.ndarray:
    """Weights (features x classes) of a multinomial logistic regression with elastic-net penalties.

    Follow the regularised leader: each step solves the penalised problem in closed form from
    the sums of all gradients so far, which keeps weights of uninformative features at zero.
    """
    pull = np.zeros((FEATURES, classes))
    squares = np.zeros((FEATURES, classes))

    def weights(ids) -> np.ndarray:
        z, n = pull[ids], squares[ids]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            e = examples[k]
            w = weights(e.ids)
            error = softmax(e.values @ w)
            error[e.label] -= 1
            gradient = e.values[:, None] * error
            n = squares[e.ids]
            squares[e.ids] = n + gradient ** 2
            pull[e.ids] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / rate * w
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The factor on held-out ``scores`` that makes their softmax most likely to give the ``labels``."""
    if not len(labels):
        return 1.0
    factors = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores * f)[np.arange(len(labels)), labels] + 1e-12).mean() for f in factors]
    return float(factors[int(np.argmin(loss))])
