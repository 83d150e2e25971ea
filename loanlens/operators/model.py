"""Modelling operators: a repeatable stratified split, balanced class weights
and a class-weighted L2 logistic regression whose intercept is penalised like
any coefficient.

The split does not depend on partitioning or row order: within each class,
rows are ordered by a seeded hash of their id, and the class's test quota is
taken from the front of that order. The cut value per class comes from the
distributed exact order statistics, so no task ever sorts a whole class.

The regression minimises ``(|w|^2 + b^2) / 2 + C * sum(s_i * log(1 + exp(-t_i (w.x_i + b))))``
with MLlib's L-BFGS: ``regParam = 1 / (C * sum(s))`` on the weighted mean loss.
MLlib never penalises its own intercept, so the intercept is fitted as the
coefficient of an extra constant input. A constant input has no spread, which
MLlib would pin to zero; flipping the sign of the whole input vector and the
label on half of the rows (chosen by a hash of the id) leaves every row's
loss unchanged and gives that input a spread.

On request the same objective is solved by
Newton's method: every task sums the gradient and Hessian of its rows with
NumPy, Spark adds the per-task partial sums (one array per Hessian row), and
the driver solves one small linear system per iteration. Newton needs about
ten passes over the training rows where L-BFGS needs a hundred or more, and
it converges to machine precision.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import col
from loanlens.operators.metrics import roc_auc
from loanlens.operators.ordered import select_ranks


def split_quotas(class_counts: dict, test_size: float) -> dict:
    """Test rows per class: ``ceil(test_size * n)`` shared by largest remainder.

    Ties in the remainder go to the smaller class label.
    """
    n = sum(class_counts.values())
    total = math.ceil(test_size * n - 1e-9)
    exact = {c: total * k / n for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def split_key(key: str, seed: int) -> Column:
    """A repeatable, random-looking sort key per id (hash first, id as tie-break)."""
    return F.concat(F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string"))), F.lit(":"),
                    col(key).cast("string"))


def keys_at_ranks(df: DataFrame, key: str, label: str, seed: int,
                  ranks: Callable[[object, int], dict[str, int]]) -> dict[object, dict[str, str]]:
    """Per class, the hashed keys at the ranks that ``ranks(class, rows)`` names.

    Only the range buckets that hold them are sorted.
    """
    keys = df.select(label, split_key(key, seed).alias("_split_key"), F.lit(1).cast("long").alias("rows"))
    return select_ranks(keys, label, "_split_key", "rows", ranks)[1]


def split_side(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42) -> Column:
    """An expression giving 'train' or 'test' for each row of ``df``, keeping class shares.

    Class counts (one row per class) are collected to size the quotas; each
    class's cut is the key at rank ``quota - 1`` of its hash order. Keys are unique
    per row, so the comparison with the cut selects exactly the quota.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    wanted = {c: q - 1 for c, q in split_quotas(counts, test_size).items() if q > 0}
    cuts = keys_at_ranks(df, key, label, seed, lambda c, n: {"cut": wanted[c]} if c in wanted else {}) if wanted else {}
    is_test = F.lit(False)
    for c, found in cuts.items():
        is_test = is_test | (col(label).eqNullSafe(F.lit(c)) & (split_key(key, seed) <= F.lit(found["cut"])))
    return F.when(is_test, F.lit("test")).otherwise(F.lit("train"))


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``df`` with the ``side`` of :func:`split_side`."""
    return df.withColumn("side", split_side(df, key, label, test_size, seed))


def fold_number(df: DataFrame, key: str, label: str, folds: int, seed: int) -> Column:
    """An expression dividing the rows of ``df`` into ``folds`` random parts, numbered from 0.

    Within a class the parts differ by one row at most.
    """
    cuts = keys_at_ranks(df, key, label, seed, lambda _, n: {str(k): n * k // folds - 1 for k in range(1, folds) if n * k >= folds})
    number = F.lit(folds - 1)
    for c, found in cuts.items():
        # a part without rows has no cut: every key lies behind it
        behind = [(split_key(key, seed) > F.lit(found[str(k)])).cast("int") if str(k) in found else F.lit(1) for k in range(1, folds)]
        number = F.when(col(label).eqNullSafe(F.lit(c)), sum(behind[1:], behind[0])).otherwise(number)
    return number


def balanced_weights(df: DataFrame, label: str, classes: int = 2) -> DataFrame:
    """``df`` with ``weight = n / (classes * n_class)``; the class table is broadcast."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    total = F.sum("_n_class").over(Window.partitionBy())
    table = counts.select(label, (total / (F.lit(float(classes)) * col("_n_class"))).alias("weight"))
    return df.join(F.broadcast(table), label, "left")


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, weight: str, key: str,
                 C: float = 0.01, penalize_intercept: bool = True, solver: str = "newton") -> tuple[list[float], float]:
    """Weighted L2 logistic regression; returns (coefficients, intercept).

    ``newton`` holds a (features + 1)^2 Hessian in each task and on the driver. For
    thousands of features ask for ``lbfgs`` (MLlib); both converge to the same solution.
    """
    features = list(features)
    if solver == "newton":
        return fit_logistic_newton(df, features, label, weight, C, penalize_intercept)
    if solver == "lbfgs":
        return fit_logistic_lbfgs(df, features, label, weight, key, C, penalize_intercept)
    raise ValueError(f"unknown solver {solver!r}")


def fit_logistic_lbfgs(df: DataFrame, features: Sequence[str], label: str, weight: str, key: str,
                       C: float = 0.01, penalize_intercept: bool = True, tol: float = 1e-12,
                       max_iter: int = 2000) -> tuple[list[float], float]:
    """The same regression with MLlib's L-BFGS (for inputs too many for Newton)."""
    features = list(features)
    w_sum = df.agg(F.sum(col(weight))).collect()[0][0]
    reg = 1.0 / (C * w_sum)
    base = df.select(*[col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)],
                     col(label).cast("double").alias("_y"), col(weight).cast("double").alias("_w"),
                     col(key).alias("_k"))
    names = [f"_x{i}" for i in range(len(features))]
    if penalize_intercept:
        flip = (F.xxhash64(col("_k")) % 2 == 0)
        sign = F.when(flip, F.lit(-1.0)).otherwise(F.lit(1.0))
        base = base.select(*[(col(n) * sign).alias(n) for n in names], sign.alias("_one"),
                           F.when(flip, 1.0 - col("_y")).otherwise(col("_y")).alias("_y"), "_w")
        names = names + ["_one"]
    # every L-BFGS iteration is one pass over the training rows: keep the assembled vectors cached
    assembled = (VectorAssembler(inputCols=names, outputCol="_features", handleInvalid="error")
                 .transform(base).select("_features", "_y", "_w").persist(StorageLevel.MEMORY_AND_DISK))
    lr = LogisticRegression(featuresCol="_features", labelCol="_y", weightCol="_w", regParam=reg,
                            elasticNetParam=0.0, standardization=False,
                            fitIntercept=not penalize_intercept, tol=tol, maxIter=max_iter)
    try:
        model = lr.fit(assembled)
    finally:
        assembled.unpersist()
    coef = model.coefficients.toArray().tolist()
    if penalize_intercept:
        return coef[:-1], coef[-1]
    return coef, float(model.intercept)


#: Arrays that one aggregation buffer holds while partial sums are added up.
SUM_FAN_IN = 32


def _sum_partials(parts: DataFrame, partitions: int, width: int) -> DataFrame:
    """Add up ``values`` per ``row`` over all ``part`` numbers, a bounded number of them at a time."""
    while True:
        parts = (parts.groupBy("row", F.floor(F.col("part") / SUM_FAN_IN).alias("part")).agg(F.aggregate(
            F.collect_list("values"), F.array_repeat(F.lit(0.0), width),
            lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b)).alias("values")))
        if partitions <= SUM_FAN_IN:
            return parts.select("row", "values")
        partitions = -(-partitions // SUM_FAN_IN)


@dataclass(frozen=True)
class Fit:
    """One regression of several over the same rows: its weight column and its ``C``."""

    weight: str
    C: float


#: Size of a step that leaves the curvature about as it was.
SMALL_STEP = 1e-3


class NewtonSteps:
    """Newton's method for one regression, fed with the sums of one pass at a time.

    The Hessian takes most of a pass's work. Near the solution it hardly changes, so the last one
    serves again (``curved`` is false) for as long as each step is much smaller than the one before.
    """

    def __init__(self, C: float, ridge: np.ndarray, tol: float, start: np.ndarray | None = None):
        self.C, self.ridge, self.tol = C, ridge, tol
        self.theta = np.zeros(len(ridge)) if start is None else start
        self.best: tuple[float, np.ndarray] | None = None
        self.step = np.zeros(len(ridge))
        self.system: np.ndarray | None = None
        self.curved, self.done = True, False

    def advance(self, gradient: np.ndarray, hessian: np.ndarray | None, loss: float) -> None:
        objective = 0.5 * float(np.sum(self.ridge * self.theta ** 2)) + self.C * loss
        if self.best is not None and objective > self.best[0] + 1e-12 * abs(self.best[0]):
            # the full step overshot: go back halfway along it
            self.step = self.step / 2.0
            self.done = np.max(np.abs(self.step)) < self.tol
            self.theta = self.best[1] if self.done else self.best[1] - self.step
            self.curved = True
            return
        self.best = (objective, self.theta.copy())
        if hessian is not None:
            self.system = np.diag(self.ridge) + self.C * hessian
        last = np.max(np.abs(self.step))
        self.step = np.linalg.solve(self.system, self.ridge * self.theta + self.C * gradient)
        self.theta = self.theta - self.step
        size = np.max(np.abs(self.step))
        self.done = size < self.tol
        self.curved = size > SMALL_STEP or (hessian is None and size > last / 10)


#: Rows whose products are held at once.
BLOCK_ROWS = 2048


def _inputs(features: Sequence[str]) -> Column:
    """The features and a constant 1 as one array, which a task reads as a matrix without a copy."""
    return F.array(*[col(f).cast("double") for f in features], F.lit(1.0)).alias("x")


def _blocks(batches: Iterator[pa.RecordBatch], *arrays: str) -> Iterator[tuple[np.ndarray, ...]]:
    """The label and the given array columns, as matrices, of a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield (part.column("y").to_numpy(zero_copy_only=False),
                   *[part.column(c).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1) for c in arrays])


def _partial_sums(thetas: dict[int, np.ndarray], weights: dict[int, int], curved: set[int], n_features: int):
    """Per task and regression: loss and gradient of the unpenalised weighted log-loss, and the Hessian of those in ``curved``.

    ``weights`` gives the position of each regression's weight.
    """
    d = n_features + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last row is [loss, gradient], those before it are the Hessian's
        sums = {m: np.zeros((d + 1 if m in curved else 1, d + 1)) for m in thetas}
        for y, x, w_all in _blocks(batches, "x", "w"):
            for weight in set(weights.values()):
                w = w_all[:, weight]
                used = w > 0
                xw, yw, w = (x, y, w) if used.all() else (x[used], y[used], w[used])
                group = [m for m in thetas if weights[m] == weight]
                z = xw @ np.stack([thetas[m] for m in group], axis=1)
                p = 1.0 / (1.0 + np.exp(-z))
                gradients = xw.T @ (w[:, None] * (p - yw[:, None]))
                losses = w @ np.logaddexp(0.0, np.where(yw[:, None] > 0.5, -z, z))
                for k, m in enumerate(group):
                    sums[m][-1, 0] += losses[k]
                    sums[m][-1, 1:] += gradients[:, k]
                    if m in curved:
                        root = xw * np.sqrt(w * p[:, k] * (1.0 - p[:, k]))[:, None]
                        sums[m][:d, :d] += root.T @ root  # a product with itself takes half the work
        part = TaskContext.get().partitionId()
        for m, block in sums.items():
            n = len(block)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part)), pa.array(m * (d + 1) + np.arange(d + 1 - n, d + 1)),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (d + 1), pa.int32()), pa.array(block.ravel()))],
                ["part", "row", "values"])

    return run


def _minimise(rows: DataFrame, steps: Sequence[NewtonSteps], weights: Sequence[int], max_iter: int) -> None:
    """Pass over ``rows`` (``x``, ``y``, ``w``) until all ``steps`` are done."""
    d = len(steps[0].theta)
    partitions = rows.rdd.getNumPartitions()
    for _ in range(max_iter):
        active = {m: s.theta for m, s in enumerate(steps) if not s.done}
        if not active:
            break
        curved = {m for m in active if steps[m].curved}
        sums = _partial_sums(active, {m: weights[m] for m in active}, curved, d - 1)
        blocks = {m: np.zeros((d + 1, d + 1)) for m in active}
        for r in _sum_partials(rows.mapInArrow(sums, "part long, row long, values array<double>"), partitions, d + 1).collect():
            blocks[r["row"] // (d + 1)][r["row"] % (d + 1)] = r["values"]
        for m, block in blocks.items():
            steps[m].advance(block[d, 1:], block[:d, :d] if m in curved else None, block[d, 0])


#: About as many rows give a fit its starting point; the passes over all rows go on from there.
START_ROWS = 50_000


def fit_logistic_many(df: DataFrame, features: Sequence[str], label: str, fits: Sequence[Fit], penalize_intercept: bool = True,
                      tol: float = 1e-10, max_iter: int = 100) -> list[np.ndarray]:
    """Several regressions over the same rows by Newton's method; returns (w..., b) of each.

    All fits share every pass over the rows, and a fit leaves out the rows whose weight is 0.
    Each minimises ``(|w|^2 [+ b^2]) / 2 + C * sum(weight * logloss)`` over all rows. Where
    there are many, a fit of some of them says where to start, which saves passes.
    """
    features = list(features)
    k = len(features)
    names = {w: f"_w{i}" for i, w in enumerate(dict.fromkeys(f.weight for f in fits))}
    rows = (df.select(*[col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)],
                      col(label).cast("double").alias("_y"), *[col(w).cast("double").alias(n) for w, n in names.items()])
            .persist(StorageLevel.MEMORY_AND_DISK))
    position = {w: i for i, w in enumerate(names)}
    weights = [position[f.weight] for f in fits]
    ridge = np.ones(k + 1)
    if not penalize_intercept:
        ridge[-1] = 0.0

    def inputs(part: DataFrame) -> DataFrame:
        return part.select(_inputs([f"_x{i}" for i in range(k)]), col("_y").alias("y"), F.array(*names.values()).alias("w"))

    start = [None] * len(fits)
    try:
        share = START_ROWS / max(rows.count(), 1)
        if share < 0.25 and penalize_intercept:
            some = rows.sample(share, seed=1).repartition(8).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                first = [NewtonSteps(f.C / share, ridge, SMALL_STEP) for f in fits]
                _minimise(inputs(some), first, weights, max_iter)
                start = [s.theta for s in first]
            finally:
                some.unpersist()
        steps = [NewtonSteps(f.C, ridge, tol, theta) for f, theta in zip(fits, start)]
        _minimise(inputs(rows), steps, weights, max_iter)
    finally:
        rows.unpersist()
    return [s.theta for s in steps]


def fit_logistic_newton(df: DataFrame, features: Sequence[str], label: str, weight: str,
                        C: float = 0.01, penalize_intercept: bool = True, tol: float = 1e-10,
                        max_iter: int = 100) -> tuple[list[float], float]:
    """Newton's method on ``(|w|^2 [+ b^2]) / 2 + C * sum(s * logloss)``; returns (w, b)."""
    theta = fit_logistic_many(df, features, label, [Fit(weight, C)], penalize_intercept, tol, max_iter)[0]
    return theta[:-1].tolist(), float(theta[-1])


def cross_validate(df: DataFrame, features: Sequence[str], key: str, label: str, penalties: Sequence[float],
                   folds: int = 5, seed: int = 43) -> DataFrame:
    """Exact AUC of each penalty strength on each left-out fold: ``C``, ``fold``, ``auc``.

    Every strength is fitted on all folds but one, with balanced class weights counted
    there. The AUC is null where a fold lacks a class.
    """
    features = list(features)
    parts = df.select(*[col(f) for f in features], col(label), fold_number(df, key, label, folds, seed).alias("_fold"))
    counts = {(r["_fold"], r[label]): r["count"] for r in parts.groupBy("_fold", label).count().collect()}
    weighted = parts
    for fold in range(folds):
        inside = {c: sum(n for (f, k), n in counts.items() if f != fold and k == c) for c in {k for _, k in counts}}
        weight = F.lit(0.0)
        for c, n in inside.items():
            if n:
                weight = F.when(col(label).eqNullSafe(F.lit(c)), F.lit(sum(inside.values()) / (2.0 * n))).otherwise(weight)
        weighted = weighted.withColumn(f"_without{fold}", F.when(col("_fold") == fold, 0.0).otherwise(weight))
    grid = [(C, fold) for C in penalties for fold in range(folds)]
    thetas = fit_logistic_many(weighted, features, label, [Fit(f"_without{fold}", C) for C, fold in grid])
    by_fold = [np.stack([t for t, (_, f) in zip(thetas, grid) if f == fold], axis=1) for fold in range(folds)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for y, x, fold in _blocks(batches, "x", "fold"):
            fold = fold[:, 0]
            scores = np.empty((len(y), len(penalties)))
            for f in np.unique(fold):
                scores[fold == f] = x[fold == f] @ by_fold[f]
            each = len(penalties)
            label_of = pa.array(np.repeat(y, each), pa.int32(), from_pandas=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.array(penalties, float), len(y))), pa.array(np.repeat(fold, each)),
                                              label_of, pa.array(scores.ravel())], ["C", "fold", "label", "score"])

    rows = parts.select(_inputs(features), col(label).cast("int").alias("y"), F.array("_fold").alias("fold"))
    scores = rows.mapInArrow(score, "C double, fold int, label int, score double")
    return roc_auc(scores, "label", "score", ["C", "fold"]).select("C", "fold", "auc")
