"""Boosted-tree presets, and the fits that jobs ask for.

A preset names the settings of one booster: learning rate, rounds, tree size, sampling, L2
penalty on leaves, dropout boosting. Trees are those of ``tabforge.ml.trees``. Settings that it
doesn't have (an L1 penalty, other kinds of boosting) are rejected with an error that names them.

A preset without ``patience`` trains all of its ``rounds``. With it, ``rounds`` is a ceiling: a
part of the rows is set aside, training stops after ``patience`` rounds without a new lowest loss
on them, and a model of the best number of rounds is fitted on all rows (or, without ``refit``,
the one at hand is cut there).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import nan_to_null, seed_hash
from tabforge.ml.trees import TASK_ROWS, Binned, BoostedTrees, bin_rows, fit_models

SUPPORTED_BOOSTING = ("gbdt", "dart")
NO_LIMIT = 1 << 30
# Rows are dealt into this many parts by a hash of their own, apart from the folds'; one part is watched.
PARTS = 10
PART_SEED = 43


class UnsupportedSetting(ValueError):
    """A booster setting the distributed engine cannot honour."""


@dataclass(frozen=True)
class BoosterPreset:
    name: str
    learning_rate: float = 0.05
    rounds: int = 1000
    patience: int | None = None
    num_leaves: int | None = None
    max_depth: int | None = None
    min_rows_per_leaf: int = 1
    subsample: float = 1.0
    feature_fraction: float = 1.0
    boosting: str = "gbdt"
    drop_rate: float = 0.1  # the last three are for dropout boosting
    skip_drop: float = 0.5
    max_drop: int = 50
    l1: float = 0.0
    l2: float = 0.0
    categorical: bool = False
    logistic: bool = False
    refit: bool = True
    seed: int = 42
    extra: dict = field(default_factory=dict)

    @property
    def depth(self) -> int:
        """Most levels below the root; a tree with a number of leaves may grow as deep as it gains."""
        if self.max_depth is not None:
            return int(self.max_depth)
        return NO_LIMIT if self.num_leaves is not None else 5

    @property
    def leaves(self) -> int:
        return int(self.num_leaves) if self.num_leaves is not None else 1 << self.depth

    def unsupported(self) -> list[str]:
        bad = []
        if self.boosting not in SUPPORTED_BOOSTING:
            bad.append(f"boosting={self.boosting!r}")
        if self.l1:
            bad.append(f"l1={self.l1}")
        for k, v in self.extra.items():
            bad.append(f"{k}={v!r}")
        if self.logistic and self.boosting == "dart":
            bad.append("boosting='dart' for a classifier")
        return bad

    def check(self) -> "BoosterPreset":
        bad = self.unsupported()
        if bad:
            raise UnsupportedSetting(f"preset {self.name!r}: settings not supported by the engine: {', '.join(bad)}")
        return self

    def with_rounds(self, rounds: int) -> "BoosterPreset":
        """The preset with exactly this many rounds."""
        return replace(self, rounds=rounds, patience=None)

    def params(self) -> dict:
        """The preset as a flat text map, for experiment records."""
        return {k: str(v) for k, v in {
            "name": self.name, "learning_rate": self.learning_rate, "rounds": self.rounds, "patience": self.patience,
            "num_leaves": self.leaves, "max_depth": self.max_depth, "min_rows_per_leaf": self.min_rows_per_leaf,
            "subsample": self.subsample, "feature_fraction": self.feature_fraction, "boosting": self.boosting, "l2": self.l2,
        }.items()}


# Three kinds of trees: by number of leaves, by depth, and by depth with text columns as categories.
LEAFWISE = BoosterPreset("leafwise", 0.05, 1000, 50, num_leaves=31, min_rows_per_leaf=20, subsample=0.8, feature_fraction=0.8)
DEPTHWISE = BoosterPreset("depthwise", 0.05, 1000, 50, max_depth=6, min_rows_per_leaf=1, subsample=0.8, feature_fraction=0.8)
CATEGORICAL = BoosterPreset("categorical", 0.05, 1000, 50, max_depth=6, l2=3.0, categorical=True)
PRESETS = {p.name: p for p in (LEAFWISE, DEPTHWISE, CATEGORICAL)}


def leaves_preset(name: str, num_leaves: int, learning_rate: float, rounds: int, **kw) -> BoosterPreset:
    """A leaf-wise preset written as leaves / learning rate / rounds, as strategy tables list them."""
    base = dict(min_rows_per_leaf=20, subsample=0.8, feature_fraction=0.8)
    base.update(kw)
    return BoosterPreset(name, learning_rate, rounds, num_leaves=num_leaves, **base)


def get_preset(name: str) -> BoosterPreset:
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown preset {name!r}; choose from {sorted(PRESETS)}") from None


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Numeric feature columns (NULL and NaN as 0) as one array column."""
    return df.withColumn(out, F.array(*[F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) for c in features]))


class EmptyTrainingSet(ValueError):
    """No rows to fit on."""


def part(key: str) -> Column:
    """The part of a row for patience; rows that share the key share the part."""
    return F.coalesce(F.pmod(seed_hash(key, PART_SEED), F.lit(PARTS)), F.lit(0)).cast("int")


@dataclass(frozen=True)
class Fit:
    """One model to train: its settings and the rows that it learns from (all by default)."""

    preset: BoosterPreset
    rows: Column | None = None


def binned(data: DataFrame, keep: list[str], label: str = "_train_label") -> Binned:
    """A prepared frame with its features in bins, to fit on several times; ``keep`` are columns that choose rows."""
    return bin_rows(data.withColumns({"label": F.col(label), "part": F.col("_part")}), ["label", "part", *keep])


def fit_all(data: DataFrame | Binned, fits: list[Fit], label: str = "_train_label", task_rows: int = TASK_ROWS) -> list[BoostedTrees]:
    """Train all models in one go on a prepared frame; ``EmptyTrainingSet`` is raised if one has no rows."""
    presets = [f.preset.check() for f in fits]
    teaches = F.filter(F.array(*[F.when(F.lit(True) if f.rows is None else f.rows, F.struct(F.lit(str(i)).alias("model"), F.lit(i).alias("preset"))) for i, f in enumerate(fits)]), lambda x: x.isNotNull())
    if isinstance(data, DataFrame):
        data, teaches = binned(data.withColumn("_models", teaches), ["_models"], label), F.col("_models")
    found = {r["model"]: BoostedTrees(r) for r in fit_models(data, presets, teaches, task_rows).collect()}
    for i, f in enumerate(fits):
        if str(i) not in found:
            raise EmptyTrainingSet(f"preset {f.preset.name!r}: no training rows")
    return [found[str(i)] for i in range(len(fits))]


def fit(preset: BoosterPreset, train: DataFrame, label: str = "_train_label") -> BoostedTrees:
    """Fit one booster on all rows of a prepared frame."""
    return fit_all(train, [Fit(preset)], label)[0]


def side_by_side(fit: Callable[[DataFrame], list[BoostedTrees]], frames: Iterable[DataFrame]) -> list[list[BoostedTrees]]:
    """Fit on several frames at the same time.

    Large models need many short Spark jobs one after the other, which leave room for those of others.
    """
    waiting = list(frames)
    with ThreadPoolExecutor(len(waiting)) as pool:
        # Each thread takes its own copy of the session's job properties.
        started = [pool.submit(inheritable_thread_target(frame.sparkSession)(fit), frame) for frame in waiting]
        return [fitted.result() for fitted in started]


def importances(model: BoostedTrees, names: list[str]) -> dict[str, float]:
    """Each feature's share of what all splits gained (all zeros when the model has no splits)."""
    vals = {n: 0.0 for n in names}
    for f, gain in zip(model.feature, model.gain):
        if f >= 0:
            vals[names[f]] += float(gain)
    total = sum(vals.values())
    return {n: (v / total if total > 0 else 0.0) for n, v in vals.items()}
