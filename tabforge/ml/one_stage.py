"""Large boosted-tree models trained in one Spark stage.

The rows are dealt evenly over the tasks of a barrier stage, which run at the same time and keep
their rows until the last round. Each task counts its own rows; the sums over all tasks, which the
next splits depend on, go through small files in the session's shared checkpoint folder. So a level
of the trees takes milliseconds instead of a Spark job, and no task sees the rows of another.
"""

from __future__ import annotations

import json
import os
import pickle
import time
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame, SparkSession

from tabforge.ml.trees import Training, _codes, grow, grow_all, pair_up

#: Most rows of all models together that one task keeps in memory (about 60 bytes each).
MOST_ROWS = 1 << 23
#: Most tasks that meet: each reads the sums of all others.
MOST_TASKS = 32
#: Seconds after which a task gives up waiting for the others.
PATIENCE = 1800


def meeting_tasks(spark: SparkSession) -> int:
    """How many tasks can run at the same time and share files; 0 where they can't.

    A checkpoint folder in a store that only Spark reads can't serve, nor can executors that come and go.
    """
    context = spark.sparkContext
    if urlparse(context.getCheckpointDir() or "none:").scheme not in ("", "file") or spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return 0
    scala = context._jsc.sc()
    return min(MOST_TASKS, context.defaultParallelism, scala.maxNumConcurrentTasks(scala.resourceProfileManager().defaultResourceProfile()))


class Meeting:
    """Sums over all tasks of a barrier stage."""

    def __init__(self, folder: str):
        context = BarrierTaskContext.get()
        # A name of this attempt, so that a stage that runs again finds no old files.
        names = context.allGather(uuid.uuid4().hex)
        self.task, self.tasks, self.step = context.partitionId(), len(names), 0
        self.folder = f"{folder}/{names[0]}"
        os.makedirs(self.folder, exist_ok=True)

    def _file(self, step: int, task: int) -> str:
        return f"{self.folder}/{step}-{task}"

    def _read(self, task: int) -> np.ndarray:
        path, begun, pause = self._file(self.step, task), time.monotonic(), 5e-5
        while True:
            try:
                with open(path, "rb") as f:
                    return np.frombuffer(f.read())
            except FileNotFoundError:
                if time.monotonic() - begun > PATIENCE:
                    raise TimeoutError(f"task {task} sent nothing for {PATIENCE} s") from None
                time.sleep(pause)
                pause = min(pause * 1.2, 0.01)

    def add_up(self, counted: list[np.ndarray]) -> list[np.ndarray]:
        """The sum of each array over all tasks, the same to the last digit in every task."""
        own, path = np.concatenate([c.ravel() for c in counted]), self._file(self.step, self.task)
        with open(f"{path}.part", "wb") as f:
            f.write(own.tobytes())
        os.rename(f"{path}.part", path)
        total = np.zeros(len(own))
        for task in range(self.tasks):
            total += own if task == self.task else self._read(task)
        if self.step:  # who has sent this step's file has read all of the step before
            os.remove(self._file(self.step - 1, self.task))
        self.step += 1
        ends = np.cumsum([c.size for c in counted])
        return [part.reshape(c.shape) for part, c in zip(np.split(total, ends[:-1]), counted)]


def train(rows: DataFrame, states: dict[str, Training], watched: dict[str, int], tasks: int) -> dict[str, Training]:
    """Train the models of ``states``; a row's ``models`` lists, as JSON, those that it teaches, or is ``watched`` for by its part."""
    folder = f"{unquote(urlparse(rows.sparkSession.sparkContext.getCheckpointDir()).path)}/sums"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            names = batch.column("models").dictionary_encode()
            listed = [json.loads(m) for m in names.dictionary.to_pylist()]
            teaches = np.array([[m in own for own in listed] for m in states], bool).reshape(len(states), -1)[:, names.indices.to_numpy()]
            parts.append((_codes(batch.column("codes")), *(batch.column(c).to_numpy() for c in ("label", "_h", "part")), teaches.T))
        features = next(iter(states.values())).features
        parts = [p for p in parts if len(p[1])] or [(np.zeros((0, features), np.uint8), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, len(states)), bool))]
        codes, label, keys, part, teaches = (np.concatenate(p) for p in zip(*parts))
        models = {}
        for (m, state), own in zip(states.items(), teaches.T):
            models[m] = grow(state, pair_up(codes[own]), label[own], keys[own], part[own] == watched[m] if m in watched else np.zeros(own.sum(), bool))
        del parts, codes, label, keys, part, teaches
        meeting = Meeting(folder)
        done = grow_all(models, meeting.add_up)
        if meeting.task == 0:
            yield pa.RecordBatch.from_pydict({"model": list(done), "state": [pickle.dumps(s, 5) for s in done.values()]})

    dealt = rows.select("models", "codes", "label", "part", "_h").repartition(tasks)
    found = dealt.mapInArrow(run, "model string, state binary", barrier=True).collect()
    return {r["model"]: pickle.loads(r["state"]) for r in found}
