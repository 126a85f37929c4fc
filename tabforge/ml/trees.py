"""Gradient-boosted regression trees: many models in one Spark job, and large ones over many tasks.

Features are cut into at most 32 bins. A tree grows best first from histograms, which hold the
number of rows and the sum of their residuals for every node, feature and bin; ``Growth`` turns
histograms into splits and asks for those of several nodes at once. Where the rows lie doesn't
matter to it, so there are two ways to count them:

* The rows of a model of up to ``TASK_ROWS`` rows meet in one task, which trains it from the first
  round to the last. One Spark job trains the models of all folds, presets and groups side by side.
* Larger models grow together in one barrier stage: every task keeps its share of the rows from the
  first round to the last, and the tasks tell each other their histograms (``tabforge.ml.one_stage``).
  Where tasks can't meet, every level of the trees takes a job of its own, and the session's driver
  adds up the histograms. Jobs take their time whatever the number of rows, so many rounds are slow.

Residuals are rounded to whole steps of a millionth of the target's range, so sums don't depend on
their order and both ways give the same trees. Rows are drawn by a hash of their key, not by place.
"""

from __future__ import annotations

import heapq
import json
import pickle
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.session import checkpoint_root, work_dir

BINS = 32
#: Most rows of one model that one task trains on.
TASK_ROWS = 1 << 17
#: Rows that the bin edges are taken from, at most about so many.
EDGE_ROWS = 50_000
#: Rounds after which large models' predictions so far are checkpointed with their rows.
STORE_EVERY = 20
#: Most tasks whose histograms are added up by the session's driver alone; those of more are first added up by other tasks.
MOST_SUMS = 32
#: Rows counted at once: their number and the sum of their residuals share the digits of one double.
BLOCK_ROWS, UNIT_BITS, COUNT_AT = 1 << 16, 19, 2.0**36
#: Most combinations of bins that are counted as one column.
CELLS = BINS * BINS
#: Rows for each slot below which features are counted one by one.
FEW_ROWS = 100

TREES = T.StructType([
    T.StructField("first", T.ArrayType(T.IntegerType())), T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())), T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("value", T.ArrayType(T.DoubleType())), T.StructField("gain", T.ArrayType(T.DoubleType())), T.StructField("base", T.DoubleType()),
    T.StructField("train_loss", T.ArrayType(T.DoubleType())), T.StructField("watched_loss", T.ArrayType(T.DoubleType())),
])


@dataclass
class Tree:
    """Nodes of one tree: rows with a bin up to ``split`` go to ``left``, others to the next node; leaves have no feature (-1)."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def deal(self, pairs: Packed, rows: np.ndarray, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves (all, or those ``wanted``) with their rows."""
        leads = np.ones(len(self.left), bool) if wanted is None else wanted.copy()
        for node in np.flatnonzero(self.feature >= 0)[::-1]:  # children come after their parents
            leads[node] = leads[self.left[node]] or leads[self.left[node] + 1]
        waiting = [(0, rows)]
        while waiting:
            node, rows = waiting.pop()
            if self.feature[node] < 0:
                yield node, rows
                continue
            left, right = self.left[node], beyond(pairs, rows, self.feature[node], self.split[node])
            if leads[left]:
                waiting.append((left, pick(rows, np.flatnonzero(~right))))
            if leads[left + 1]:
                waiting.append((left + 1, pick(rows, np.flatnonzero(right))))

    def add(self, pairs: Packed, margin: np.ndarray, weight: float) -> None:
        """Add the tree's values to the predictions of all rows."""
        for node, rows in self.deal(pairs, np.arange(len(margin))):
            margin[rows] += weight * self.value[node]


class Growth:
    """One tree while it grows: the leaf whose split gains most is split next.

    Splits are looked up some nodes ahead, so a few rounds of counting are enough for a tree.
    """

    def __init__(self, leaves: int, depth: int, least_rows: int, l2: float, features: np.ndarray):
        self.budget, self.depth, self.least, self.l2, self.features = leaves - 1, depth, least_rows, l2, features
        self.feature, self.split, self.left, self.gain, self.level = [], [], [], [], []
        self.count, self.total, self.parent = [], [], []
        self.low: list[tuple[float, float]] = []  # count and total of the rows up to the best split
        self.histograms: dict[int, np.ndarray] = {}
        self.queue: list[tuple[float, int]] = []
        self.kept: list[int] = []
        self.grown: list[int] = []  # all nodes that the last call of split_more split
        self.counted: list[int] = []  # those of them whose children may be split too
        self.small: list[int] = []

    def _add(self, histograms: np.ndarray, parents: list[int]) -> None:
        """New nodes with their best splits, from (node, count or total, feature, bin)."""
        running = histograms[:, :, self.features].cumsum(axis=3)
        whole = running[:, :, :1, -1:]
        n, total = running[:, 0], running[:, 1]
        rest_n, rest_total = whole[:, 0] - n, whole[:, 1] - total
        poor = np.minimum(n, rest_n) < self.least
        gain = total * total / np.maximum(n + self.l2, 1e-9) + rest_total * rest_total / np.maximum(rest_n + self.l2, 1e-9)
        gain[poor] = -np.inf
        flat = gain.reshape(len(gain), -1)
        best = flat.argmax(axis=1)
        each = np.arange(len(best))
        own_n, own_total = whole[:, 0, 0, 0], whole[:, 1, 0, 0]
        self.low += zip(n.reshape(len(gain), -1)[each, best].tolist(), total.reshape(len(gain), -1)[each, best].tolist())
        gained = flat[each, best] - own_total**2 / np.maximum(own_n + self.l2, 1e-9)
        for k, (up, place, g) in enumerate(zip(parents, best.tolist(), gained.tolist())):
            level = self.level[up] + 1 if up >= 0 else 0
            node = len(self.left)
            self.parent.append(up)
            self.level.append(level)
            self.left.append(-1)
            self.feature.append(int(self.features[place // BINS]))
            self.split.append(place % BINS)
            self.gain.append(g if level < self.depth else -np.inf)
            self.count.append(float(own_n[k]))
            self.total.append(float(own_total[k]))
            self.histograms[node] = histograms[k]

    def start(self, histogram: np.ndarray) -> None:
        self._add(histogram[None], [-1])
        self.queue = [(-self.gain[0], 0)]

    def _close(self, node: int) -> None:
        """Split a node whose children stay leaves: its own histogram tells all about them."""
        del self.histograms[node]
        n, total = self.low[node]
        self.left[node] = len(self.left)
        for own_n, own_total in ((n, total), (self.count[node] - n, self.total[node] - total)):
            self.parent.append(node)
            self.level.append(self.level[node] + 1)
            self.left.append(-1)
            self.feature.append(-1)
            self.split.append(0)
            self.gain.append(-np.inf)
            self.count.append(own_n)
            self.total.append(own_total)
            self.low.append((0.0, 0.0))

    def _ahead(self) -> list[int]:
        """Nodes to be split if none of their children gains more than what is known by now."""
        known, found = list(self.queue), []
        for _ in range(self.budget):
            if not known or not known[0][0] < 0:
                break
            _, node = heapq.heappop(known)
            if self.left[node] < 0:
                found.append(node)
            else:
                for child in (self.left[node], self.left[node] + 1):
                    heapq.heappush(known, (-self.gain[child], child))
        return found

    def split_more(self) -> list[int]:
        """Split the nodes that the tree needs next; their smaller children, whose rows are to be counted, or none at the end."""
        self.grown = []
        while self.queue and self.budget > 0:
            lowest, node = self.queue[0]
            if not lowest < 0:
                break
            if self.left[node] < 0:
                ahead = self._ahead()
                self.grown += ahead
                self.counted = [k for k in ahead if self.budget > 1 and self.level[k] + 1 < self.depth]
                for k in ahead:
                    if k not in self.counted:
                        self._close(k)
                if not self.counted:
                    continue
                self.small, at = [], len(self.left)
                for k in self.counted:
                    self.left[k] = at
                    self.small.append(at if 2 * self.low[k][0] <= self.count[k] else at + 1)
                    at += 2
                return self.small
            heapq.heappop(self.queue)
            self.kept.append(node)
            self.budget -= 1
            for child in (self.left[node], self.left[node] + 1):
                heapq.heappush(self.queue, (-self.gain[child], child))
        return []

    def learn(self, histograms: np.ndarray) -> None:
        """Take the counted histograms of ``small``; those of the larger children are the rest of their parents'."""
        both = np.empty((2 * len(self.counted), *histograms.shape[1:]))
        for i, (k, small) in enumerate(zip(self.counted, self.small)):
            first = small == self.left[k]
            both[2 * i + (not first)] = histograms[i]
            both[2 * i + first] = self.histograms.pop(k) - histograms[i]
        self._add(both, [k for k in self.counted for _ in range(2)])

    def nodes(self) -> Tree:
        """All nodes so far, with those that wait to be counted as leaves."""
        fresh = [-1] * (2 * len(self.counted))
        left = np.array(self.left + fresh)
        feature, nothing = np.array(self.feature + fresh), np.zeros(len(left))
        return Tree(np.where(left >= 0, feature, -1), np.array(self.split + fresh), left, nothing, nothing)

    def finish(self, unit: float) -> tuple[Tree, np.ndarray]:
        """The tree, and for every node looked at the leaf that its rows belong to."""
        number, kept = {0: 0}, set(self.kept)
        for k in self.kept:
            number[self.left[k]], number[self.left[k] + 1] = len(number), len(number) + 1
        owner = np.zeros(len(self.left), np.int32)
        tree = Tree(np.full(len(number), -1), np.zeros(len(number), int), np.full(len(number), -1), np.zeros(len(number)), np.zeros(len(number)))
        for k, up in enumerate(self.parent):
            owner[k] = number[k] if k in number else owner[up]
            if k in number:
                i = number[k]
                tree.value[i] = unit * self.total[k] / max(self.count[k] + self.l2, 1e-9)
                if k in kept:
                    tree.feature[i], tree.split[i], tree.left[i], tree.gain[i] = self.feature[k], self.split[k], number[self.left[k]], self.gain[k] * unit**2
        return tree, owner


@dataclass
class Packed:
    """Bins of some rows: of every feature (feature, row), and of several features joined to one number (column, row)."""

    codes: np.ndarray
    joined: np.ndarray
    parts: list[tuple[tuple[int, int], ...]]  # each column's features and their numbers of bins


def pair_up(codes: np.ndarray) -> Packed:
    """Join features (row, feature) as long as a column has at most ``CELLS`` combinations of bins.

    Two features of all ``BINS`` fit, or many of a few bins each, so counting takes far fewer passes than there are features.
    """
    codes = np.ascontiguousarray(codes.T, np.uint8)
    sizes = [int(c.max()) + 1 if len(c) else 1 for c in codes]
    parts: list[list[int]] = []
    for f in sorted(range(len(codes)), key=lambda f: -sizes[f]):
        for part in parts:
            if sizes[f] * np.prod([sizes[k] for k in part]) <= CELLS:
                part.append(f)
                break
        else:
            parts.append([f])
    joined = np.zeros((len(parts), codes.shape[1]), np.uint16)
    for column, part in zip(joined, parts):
        for f in part:
            column *= sizes[f]
            column += codes[f]
    return Packed(codes, joined, [tuple((f, sizes[f]) for f in part) for part in parts])


@lru_cache(maxsize=256)
def _apart(part: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Which combinations of a joined column belong to which bin (combination, bin), and the bins' places among those of all features."""
    sizes = [size for _, size in part]
    each = np.unravel_index(np.arange(np.prod(sizes)), sizes)
    return (np.concatenate([own[:, None] == np.arange(size) for own, size in zip(each, sizes)], axis=1).astype(float),
            np.concatenate([f * BINS + np.arange(size) for f, size in part]))


def pick(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of some rows. All of them exist; without checking that, numpy takes half the time."""
    return values.take(rows, mode="clip")


def beyond(pairs: Packed, rows: np.ndarray, feature: int, split: int) -> np.ndarray:
    """Whether each of the rows has a bin above ``split``."""
    return pick(pairs.codes[feature], rows) > split


def count_rows(pairs: Packed, rows: np.ndarray, slot: np.ndarray, residual: np.ndarray, slots: int, features: int) -> np.ndarray:
    """Histograms (slot, count or total, feature, bin) of ``rows``, whose slots and residuals are given.

    Many rows are counted for several features at once; a few aren't worth the larger tables.
    """
    out = np.zeros((slots, 2, features * BINS))
    for at in range(0, len(rows), BLOCK_ROWS):
        block = slice(at, at + BLOCK_ROWS)
        own, weight, where = rows[block], residual[block] + COUNT_AT, slot[block]
        if len(own) < FEW_ROWS * slots:
            places = pairs.codes.take(own, axis=1) + (np.arange(features) * BINS)[:, None] + where * (features * BINS)
            packed = np.bincount(places.ravel(), np.tile(weight, features), slots * features * BINS).reshape(slots, -1)
        else:
            packed = np.zeros((slots, features * BINS))
            for column, part in zip(pairs.joined, pairs.parts):
                bins, places = _apart(part)
                both = pick(column, own) if slots == 1 else pick(column, own) + where * len(bins)
                packed[:, places] = np.bincount(both, weight, slots * len(bins)).reshape(slots, -1) @ bins
        count = np.floor(packed / COUNT_AT + 0.5)
        out[:, 0] += count
        out[:, 1] += packed - count * COUNT_AT
    return out.reshape(slots, 2, features, BINS)


def drawn(keys: np.ndarray, seed: int, number: int, share: float) -> np.ndarray:
    """Whether each row takes part in this round."""
    if share >= 1:
        return np.ones(len(keys), bool)
    x = keys.astype(np.uint64) + np.uint64((seed * 1_000_003 + number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(40)).astype(float) < share * (1 << 24)


class Training:
    """The state of one model in training, apart from its rows."""

    def __init__(self, preset, features: int, base: float, span: float):
        self.preset, self.features, self.base = preset, features, base
        self.unit = max(span, 1e-300) / (1 << UNIT_BITS)
        self.trees: list[Tree] = []
        self.weights: list[float] = []
        self.train_loss: list[float] = []
        self.watched_loss: list[float] = []

    def residuals(self, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """What is left to explain, in whole units."""
        far = label - (1 / (1 + np.exp(-margin)) if self.preset.logistic else margin)
        limit = 1 << UNIT_BITS
        return np.rint(far / self.unit).clip(-limit, limit)

    def loss(self, label: np.ndarray, margin: np.ndarray) -> float:
        """Sum of squared errors."""
        far = label - (1 / (1 + np.exp(-margin)) if self.preset.logistic else margin)
        return float(far @ far)

    def begin(self) -> tuple[Growth, list[int]]:
        """A tree to grow, and the trees that this round leaves out (dropout boosting)."""
        p, number = self.preset, len(self.trees)
        draw = np.random.default_rng([p.seed, number])
        chosen = np.sort(draw.permutation(self.features)[: max(1, round(p.feature_fraction * self.features))])
        dropped: list[int] = []
        if p.boosting == "dart" and number and draw.random() >= p.skip_drop:
            dropped = np.flatnonzero(draw.random(number) < p.drop_rate)[: p.max_drop].tolist()
        return Growth(p.leaves, p.depth, p.min_rows_per_leaf, p.l2, chosen), dropped

    def end(self, tree: Tree, dropped: list[int]) -> list[tuple[int, float]]:
        """Take in a tree; by how much which trees' weights change."""
        rate = self.preset.learning_rate * (4 if self.preset.logistic else 1)
        changes = []
        if dropped:  # the new tree and those left out share what they explain together
            share = len(dropped) / (len(dropped) + self.preset.learning_rate)
            for k in dropped:
                changes.append((k, self.weights[k] * (share - 1)))
                self.weights[k] *= share
            rate /= len(dropped) + self.preset.learning_rate
        self.trees.append(tree)
        self.weights.append(rate)
        return [*changes, (len(self.trees) - 1, rate)]

    def stopped(self) -> bool:
        patience, losses = self.preset.patience, self.watched_loss
        return len(self.trees) >= self.preset.rounds or (patience is not None and len(losses) > patience and min(losses[-patience:]) >= min(losses[:-patience]))

    def best_round(self) -> int:
        """The round of the lowest watched loss, the earliest of several; the last one if no row was watched."""
        return int(np.argmin(self.watched_loss)) + 1 if self.watched_loss else len(self.trees)

    def cut(self, rounds: int) -> None:
        self.trees, self.weights = self.trees[:rounds], self.weights[:rounds]

    def row(self, edges: list[np.ndarray]) -> dict:
        """The finished model as a row of ``TREES``."""
        sizes = [len(t.feature) for t in self.trees]
        first = np.cumsum([0, *sizes])
        joined = {n: np.concatenate([getattr(t, n) for t in self.trees] or [np.zeros(0)]) for n in ("feature", "split", "left", "gain")}
        bounds = np.full((self.features, BINS), np.inf)
        for k, e in enumerate(edges):
            bounds[k, : len(e)] = e
        feature = joined["feature"].astype(int)
        return {
            "first": first.astype(np.int32), "feature": feature.astype(np.int32), "left": joined["left"].astype(np.int32), "gain": joined["gain"],
            "threshold": np.where(feature >= 0, bounds[feature, joined["split"].astype(int)], 0.0),
            "value": np.concatenate([t.value * w for t, w in zip(self.trees, self.weights)] or [np.zeros(0)]),
            "base": self.base, "train_loss": self.train_loss, "watched_loss": self.watched_loss,
        }


def _base(preset, mean: float) -> float:
    mean = float(np.float32(mean))  # the same whatever the order of summing
    if preset.logistic:
        share = min(max(mean, 1e-6), 1 - 1e-6)
        return float(np.log(share / (1 - share)))
    return mean


def grow(state: Training, pairs: Packed, label: np.ndarray, keys: np.ndarray, watched: np.ndarray) -> Generator[np.ndarray, np.ndarray, Training]:
    """Train one model. Watched rows don't teach; their loss is recorded after every round.

    The rows may be some of the model's only: all that is counted over them is yielded, and what
    comes back is taken for the sum over all rows.
    """
    preset, features = state.preset, state.features
    margin, teaching, watching = np.full(len(label), state.base), np.flatnonzero(~watched), np.flatnonzero(watched)
    while not state.stopped():
        number = len(state.trees)
        growth, dropped = state.begin()
        for k in dropped:
            state.trees[k].add(pairs, margin, -state.weights[k])
        residual = state.residuals(label, margin)
        taught = drawn(keys, preset.seed, number, preset.subsample) & ~watched
        rows, others = np.flatnonzero(taught), np.flatnonzero(~taught)
        growth.start((yield count_rows(pairs, rows, np.zeros(len(rows), np.intp), pick(residual, rows), 1, features))[0])
        inside, small = {0: rows}, [0]
        while small:
            small = growth.split_more()
            for k in growth.grown:
                rows = inside.pop(k)
                right = beyond(pairs, rows, growth.feature[k], growth.split[k])
                inside[growth.left[k]], inside[growth.left[k] + 1] = pick(rows, np.flatnonzero(~right)), pick(rows, np.flatnonzero(right))
            if small:
                own = [inside[k] for k in small]
                rows = np.concatenate(own)
                growth.learn((yield count_rows(pairs, rows, np.repeat(np.arange(len(own)), [len(r) for r in own]), pick(residual, rows), len(own), features)))
        tree, owner = growth.finish(state.unit)
        for k, change in state.end(tree, dropped):
            if k < number:  # back in, at the new weight
                state.trees[k].add(pairs, margin, state.weights[k])
            else:
                for node, rows in inside.items():
                    margin[rows] = pick(margin, rows) + change * tree.value[owner[node]]
                for node, rows in tree.deal(pairs, others):
                    margin[rows] = pick(margin, rows) + change * tree.value[node]
        errors = yield np.array([x for rows in (teaching, watching) for x in (state.loss(pick(label, rows), pick(margin, rows)), len(rows))], float)
        state.train_loss.append(float((errors[0] / errors[1]) ** 0.5))
        if errors[3]:
            state.watched_loss.append(float((errors[2] / errors[3]) ** 0.5))
    return state


def grow_all(models: dict[str, Generator], add_up: Callable[[list[np.ndarray]], list[np.ndarray]]) -> dict[str, Training]:
    """Train models side by side; ``add_up`` makes sums over all rows of what was counted over those at hand."""
    done, sums = {}, dict.fromkeys(models)
    while sums:
        counted = {}
        for m, total in sums.items():
            try:
                counted[m] = models[m].send(total)
            except StopIteration as end:
                done[m] = end.value
        sums = dict(zip(counted, add_up(list(counted.values())))) if counted else {}
    return done


def train_here(preset, codes: np.ndarray, label: np.ndarray, keys: np.ndarray, watched: np.ndarray) -> Training:
    """Train one model on rows in memory."""
    learn = label[~watched]
    state = Training(preset, codes.shape[1], _base(preset, learn.mean()), float(np.ptp(learn)))
    return grow_all({"": grow(state, pair_up(codes), label, keys, watched)}, lambda counted: counted)[""]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _codes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def bin_edges(data: DataFrame, rows: int = EDGE_ROWS) -> list[np.ndarray]:
    """Upper bounds of every feature's bins but the last, at equal numbers of rows.

    Of more than ``rows`` rows, about so many are looked at, chosen by key (``_h``).
    """
    n = data.count()
    seen = data if n <= rows else data.where(F.pmod(F.xxhash64(F.lit("edges"), "_h"), F.lit(1 << 30)) < int(rows / n * (1 << 30)))
    edges = []
    for values in _matrix(seen.select("features").toArrow().column(0)).T:
        distinct = np.unique(values)
        if len(distinct) <= BINS:
            edges.append((distinct[:-1] + distinct[1:]) / 2)
        else:
            edges.append(np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower")))
    return edges


def _train_group(presets: list, edges: list[np.ndarray], table: pa.Table) -> pa.Table:
    """Train the model whose rows these are."""
    preset = presets[table.column("preset")[0].as_py()]
    codes, label, keys, part = _codes(table.column("codes")), *(table.column(c).to_numpy() for c in ("label", "_h", "part"))
    watched = (part == part.min()) & (part.max() > part.min()) if preset.patience is not None else np.zeros(len(part), bool)
    state = train_here(preset, codes, label, keys, watched)
    if preset.patience is not None and preset.refit:
        search, state = state, train_here(preset.with_rounds(state.best_round()), codes, label, keys, np.zeros(len(part), bool))
        state.train_loss, state.watched_loss = search.train_loss, search.watched_loss
    elif preset.patience is not None:
        state.cut(state.best_round())
    return _model_table([table.column("model")[0].as_py()], [state], edges)


def _model_table(models: list[str], states: list[Training], edges: list[np.ndarray]) -> pa.Table:
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = [{"model": m} | s.row(edges) for m, s in zip(models, states)]
    return pa.Table.from_pylist(rows, to_arrow_schema(T.StructType([T.StructField("model", T.StringType()), *TREES])))


@dataclass(frozen=True)
class Binned:
    """Stored rows whose features are ``codes``, one byte for each feature's bin."""

    rows: DataFrame
    edges: list[np.ndarray]


def bin_rows(data: DataFrame, keep: list[str]) -> Binned:
    """Replace ``features`` by bins, once for all models that learn from these rows; other columns are ``_h`` and ``keep``."""
    edges = bin_edges(data)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(0))
            codes = np.stack([np.searchsorted(e, v) for e, v in zip(edges, values.T)], axis=1).astype(np.uint8) if len(values) else ()
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), *batch.columns[1:]], names=["codes", *batch.schema.names[1:]])

    chosen = data.select("features", "_h", *keep)
    coded = chosen.mapInArrow(cut, T.StructType([T.StructField("codes", T.BinaryType()), *chosen.schema.fields[1:]]))
    path = work_dir(data.sparkSession, "binned")
    coded.write.parquet(path)
    return Binned(data.sparkSession.read.schema(coded.schema).parquet(path), edges)


def fit_models(data: Binned, presets: list, models: Column, task_rows: int = TASK_ROWS) -> DataFrame:
    """Train many models over binned rows with ``label``, ``part`` and ``_h`` (a hash of the key).

    ``models`` is an array of (model, preset): the names of the models that a row teaches and the
    place of their settings in ``presets``. Returns one row for each model that has rows, as
    ``TREES`` describes it. For a preset with patience, the rows of the lowest part of a model
    are watched; the model of the best round is then trained again on all its rows.
    """
    edges, spark = data.edges, data.rows.sparkSession
    taught = data.rows.select(models.alias("m"), "codes", F.col("label").cast("double").alias("label"), "part", "_h")
    rows = taught.withColumn("m", F.explode("m")).select("m.*", "codes", "label", "part", "_h")
    sizes = rows.groupBy("model").count()
    number = sizes.agg(F.count(F.lit(1)).alias("n"), F.max("count").alias("most")).first()
    large = [r["model"] for r in sizes.where(F.col("count") > task_rows).collect()] if (number["most"] or 0) > task_rows else []
    near = rows.where(~F.col("model").isin(large)) if large else rows
    # Far more partitions than models, so that few of them share a task.
    dealt = near.repartition(min(max(1, 8 * number["n"]), 4096), "model")
    fitted = dealt.groupBy("model").applyInArrow(lambda table: _train_group(presets, edges, table), T.StructType([T.StructField("model", T.StringType()), *TREES]))
    if large:
        fitted = fitted.unionByName(spark.createDataFrame(_train_spread(taught, large, presets, edges), fitted.schema))
    path = work_dir(spark, "models")
    fitted.write.parquet(path)
    return spark.read.schema(fitted.schema).parquet(path)


def _train_spread(rows: DataFrame, large: list[str], presets: list, edges: list[np.ndarray]) -> pa.Table:
    """Train models whose rows lie in many tasks, all at once; ``m`` names the models that a row teaches."""
    each = rows.select(F.explode("m").alias("m"), "part").select("m.*", "part").where(F.col("model").isin(large))
    low = {r["model"]: r for r in each.groupBy("model").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.first("preset").alias("preset")).collect()}
    names = sorted(low)
    chosen = {m: presets[low[m]["preset"]] for m in names}
    watched = {m: low[m]["low"] for m in names if chosen[m].patience is not None and low[m]["low"] < low[m]["high"]}
    states = _grow_together(rows, chosen, watched, len(edges))
    searched = {m: states[m] for m in names if chosen[m].patience is not None}
    again = {m: chosen[m].with_rounds(state.best_round()) for m, state in searched.items() if chosen[m].refit}
    for m, state in (_grow_together(rows, again, {}, len(edges)) if again else {}).items():
        state.train_loss, state.watched_loss = searched[m].train_loss, searched[m].watched_loss
        states[m] = state
    for m in searched.keys() - again.keys():
        states[m].cut(states[m].best_round())
    return _model_table(names, [states[m] for m in names], edges)


@dataclass
class _Block:
    """Some rows that the same models learn from or watch, with each model's predictions so far."""

    models: list[str]
    pairs: Packed
    label: np.ndarray
    keys: np.ndarray
    part: np.ndarray
    margin: np.ndarray  # (model, row)


@dataclass
class _Ask:
    """What the tasks need to know of one model to count for it; ``settings`` has no trees."""

    settings: Training
    number: int
    watched: int | None
    without: list[tuple[Tree, float]]  # left out in this round
    nodes: Tree | None = None
    slot: np.ndarray | None = None
    slots: int = 1


def _blocks(rows: DataFrame, bases: dict[str, float]) -> RDD:
    """The rows dealt evenly over the tasks, and joined to blocks that teach the same models."""

    def join(models: str, parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        codes, label, keys, part = (np.concatenate(p) for p in zip(*parts))
        names = json.loads(models)
        block = _Block(names, pair_up(codes), label, keys, part, np.repeat([[bases[m]] for m in names], len(part), axis=1))
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, 5)], pa.binary())], names=["block"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[list[np.ndarray]]] = {}
        for batch in batches:
            names = batch.column("models").dictionary_encode()
            values = [_codes(batch.column("codes")), *(batch.column(c).to_numpy() for c in ("label", "_h", "part"))]
            for i, m in enumerate(names.dictionary.to_pylist()):
                mine = names.indices.to_numpy() == i
                if m in waiting and sum(len(p[1]) for p in waiting[m]) + mine.sum() > BLOCK_ROWS:
                    yield join(m, waiting.pop(m))
                waiting.setdefault(m, []).append([v[mine] for v in values])
        for m, parts in waiting.items():
            yield join(m, parts)

    # Rows of the same models meet, so that blocks are large.
    dealt = rows.select("models", "codes", "label", "part", "_h").repartitionByRange(rows.sparkSession.sparkContext.defaultParallelism, "models", "_h", "codes")
    return dealt.mapInArrow(collect, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))


def _count(blocks: RDD, asked: dict[str, _Ask]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Histograms of the nodes asked for, and at a tree's root the errors (sum and rows, of taught and watched ones)."""

    def count(b: _Block, far: np.ndarray, ask: _Ask, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        s, errors = ask.settings, np.zeros(4)
        learn = np.ones(len(far), bool) if ask.watched is None else b.part != ask.watched
        rows = np.flatnonzero(learn & taught)
        if ask.nodes is None:
            errors[:] = s.loss(b.label[learn], far[learn]), learn.sum(), s.loss(b.label[~learn], far[~learn]), (~learn).sum()
            slot = np.zeros(len(rows), np.intp)
        else:
            found = list(ask.nodes.deal(b.pairs, rows, ask.slot >= 0))
            rows = np.concatenate([r for _, r in found])
            slot = np.repeat(ask.slot[[node for node, _ in found]], [len(r) for _, r in found])
        if ask.without:
            far = far.copy()
            for tree, weight in ask.without:
                tree.add(b.pairs, far, -weight)
        return count_rows(b.pairs, rows, slot, s.residuals(b.label[rows], far[rows]), ask.slots, s.features), errors

    def add_up(found: Iterator[_Block]) -> Iterator[dict]:
        total: dict[str, tuple] = {}
        for b in found:
            draws: dict[tuple, np.ndarray] = {}
            for m, far in zip(b.models, b.margin):
                if m in asked:
                    p = asked[m].settings.preset
                    draw = p.seed, asked[m].number, p.subsample
                    if draw not in draws:
                        draws[draw] = drawn(b.keys, *draw)
                    counted, errors = count(b, far, asked[m], draws[draw])
                    before = total.get(m, (0, 0))
                    total[m] = before[0] + counted, before[1] + errors
        yield total

    def both(a: dict, b: dict) -> dict:
        return a | {m: (a[m][0] + h, a[m][1] + e) if m in a else (h, e) for m, (h, e) in b.items()}

    sums = blocks.mapPartitions(add_up)
    return sums.treeReduce(both) if sums.getNumPartitions() > MOST_SUMS else reduce(both, sums.collect())


def _moved(blocks: RDD, changes: dict[str, list[tuple[Tree, float]]]) -> RDD:
    """The blocks of these models with the trees added to their predictions."""

    def move(b: _Block) -> _Block:
        kept = [i for i, m in enumerate(b.models) if m in changes]
        margin = b.margin[kept]
        for i, far in zip(kept, margin):
            for tree, weight in changes[b.models[i]]:
                tree.add(b.pairs, far, weight)
        return replace(b, models=[b.models[i] for i in kept], margin=margin)

    return blocks.map(move).filter(lambda b: b.models)


def _grow_together(rows: DataFrame, presets: dict, watched: dict[str, int], features: int) -> dict[str, Training]:
    """Train all models side by side: in one stage if its tasks can meet and have room for the rows, or else with a job for each level.

    Such a job counts for every model, and each task sends one sum of its rows.
    """
    from tabforge.ml import one_stage

    checkpoint_root(rows.sparkSession)
    names = F.filter(F.transform("m", lambda x: x["model"]), lambda m: m.isin(list(presets)))
    rows = rows.withColumn("models", F.to_json(names)).where(F.size(names) > 0)
    each = rows.select(F.explode(names).alias("model"), "label", "part")
    taught = F.when(F.coalesce(F.col("part") != F.element_at(F.create_map(*[F.lit(x) for kv in watched.items() for x in kv]), F.col("model")), F.lit(True)) if watched else F.lit(True), F.col("label"))
    found = {r["model"]: r for r in each.groupBy("model").agg(F.avg(taught).alias("mean"), F.min(taught).alias("low"), F.max(taught).alias("high"), F.count(F.lit(1)).alias("n")).collect()}
    states, settings = ({m: Training(p, features, _base(p, found[m]["mean"]), found[m]["high"] - found[m]["low"]) for m, p in presets.items()} for _ in range(2))
    tasks = one_stage.meeting_tasks(rows.sparkSession)
    if tasks and sum(found[m]["n"] for m in presets) <= tasks * one_stage.MOST_ROWS:
        return one_stage.train(rows, settings, watched, tasks)
    current = _blocks(rows, {m: s.base for m, s in states.items()}).persist(StorageLevel.MEMORY_AND_DISK)

    going, last = dict(states), None
    for number in range(1 + max(p.rounds for p in presets.values())):
        growths, asks, dropped = {}, {}, {}
        for m, state in going.items():
            # After the last round only the errors are needed.
            growths[m], dropped[m] = state.begin()
            asks[m] = _Ask(settings[m], number, watched.get(m), [(state.trees[k], state.weights[k]) for k in dropped[m]])
        for m, (histograms, errors) in _count(current, asks).items():
            state = going[m]
            if number:
                state.train_loss.append(float((errors[0] / errors[1]) ** 0.5))
                if errors[3]:
                    state.watched_loss.append(float((errors[2] / errors[3]) ** 0.5))
            if state.stopped():
                del going[m], growths[m]
            else:
                growths[m].start(histograms[0])
        if last is not None:
            last.unpersist()
        if not going:
            break
        growing = dict(growths)
        while growing:
            for m, growth in list(growing.items()):
                if small := growth.split_more():
                    ask = asks[m]
                    ask.nodes, ask.slots = growth.nodes(), len(small)
                    ask.slot = np.full(len(ask.nodes.left), -1)
                    ask.slot[small] = np.arange(len(small))
                else:
                    del growing[m]
            for m, (histograms, _) in (_count(current, {m: asks[m] for m in growing}) if growing else {}).items():
                growing[m].learn(histograms)
        changes = {}
        for m, growth in growths.items():
            tree, _ = growth.finish(going[m].unit)
            changes[m] = [(going[m].trees[k], change) for k, change in going[m].end(tree, dropped[m])]
        last, current = current, _moved(current, changes).persist(StorageLevel.MEMORY_AND_DISK)
        if number % STORE_EVERY == STORE_EVERY - 1:
            current.checkpoint()
    current.unpersist()
    return states


class BoostedTrees:
    """A trained model. It scores the array column ``features`` and is stored as a small table."""

    def __init__(self, row):
        self.row = row
        self.first, self.feature, self.left = (np.array(row[c], dtype=np.int64) for c in ("first", "feature", "left"))
        self.threshold, self.value, self.gain = (np.array(row[c], dtype=float) for c in ("threshold", "value", "gain"))
        self.base, self.train_loss, self.watched_loss = row["base"], list(row["train_loss"]), list(row["watched_loss"])

    @property
    def rounds(self) -> int:
        return len(self.first) - 1

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Sum of all trees for every row of the matrix."""
        out, columns = np.full(len(x), self.base), np.ascontiguousarray(x.T)
        for first in self.first[:-1]:
            at, rows = np.full(len(x), first), np.arange(len(x))
            while len(rows):
                node = at[rows]
                inner = self.feature[node] >= 0
                rows, node = rows[inner], node[inner]
                at[rows] = first + self.left[node] + (columns[self.feature[node], rows] > self.threshold[node])
            out += self.value[at]
        return out

    def transform(self, df: DataFrame, out: str = "prediction", features: str = "features") -> DataFrame:
        return df.withColumn(out, chosen_predictor([self])(features, F.lit(0)))

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([tuple(self.row[f.name] for f in TREES)], TREES).write.parquet(path)

    @staticmethod
    def load(spark, path: str) -> "BoostedTrees":
        return BoostedTrees(spark.read.schema(TREES).parquet(path).first())


def predictor(models: list[BoostedTrees]):
    """A function from the features' column to an array of all models' predictions."""
    sent = _sent(models)

    @F.arrow_udf("array<double>")
    def predict(features: pa.Array) -> pa.Array:
        x, k = _matrix(features), len(sent.value)
        made = np.stack([m.margin(x) for m in sent.value], axis=1) if len(x) else np.zeros((0, k))
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * k, made.ravel())

    return predict


def chosen_predictor(models: list[BoostedTrees], edges: list[np.ndarray] | None = None):
    """A function from the features' column and a model's number to that model's prediction.

    With the ``edges`` of binned rows, it takes their codes for features.
    """
    sent = _sent(models)
    # A value in the middle of each bin stands for all of it.
    middles = None if edges is None else [np.r_[e[:1] - 1, (e[:-1] + e[1:]) / 2, e[-1:] + 1] if len(e) else np.zeros(1) for e in edges]

    @F.arrow_udf("double")
    def predict(features: pa.Array, number: pa.Array) -> pa.Array:
        if middles is None:
            x = _matrix(features)
        else:
            x = np.stack([m[c] for m, c in zip(middles, _codes(features).T)], axis=1) if len(features) else np.zeros((0, 1))
        number = number.to_numpy(zero_copy_only=False)
        out = np.zeros(len(x))
        for k in np.unique(number):
            out[number == k] = sent.value[int(k)].margin(x[number == k])
        return pa.array(out)

    return predict


def _sent(models: list[BoostedTrees]):
    return SparkSession.getActiveSession().sparkContext.broadcast(models)
