"""Blend selection against a plain search, and streamed lag forecasts against one batch."""

from __future__ import annotations

import random
from collections import defaultdict
from math import log1p, nan, sqrt
from tabforge.ml.blend import select_blend
from tabforge.sources.tables import load


def plain_blend(rows: list[tuple]) -> list[tuple]:
    cells = defaultdict(list)
    for run, key, y, p in rows:
        if None not in (y, p) and y == y and p == p:
            cells[run, key].append((p, y))
    mean = {k: tuple(sum(x) / len(v) for x in zip(*v)) for k, v in cells.items()}
    keys = {run: {k for r, k in mean if r == run} for run, _ in mean}
    out, left = [], set(keys)
    while left:
        pool, grown = {min(left)}, True
        while grown:
            more = {r for r in left - pool if any(keys[r] & keys[q] for q in pool)}
            pool, grown = pool | more, bool(more)
        left -= pool
        common = set.intersection(*(keys[r] for r in pool))

        def error(runs: list[int]) -> float:
            gaps = [[log1p(max(sum(mean[r, k][i] for r in runs) / len(runs), 0)) for i in (0, 1)] for k in common]
            return round(sqrt(sum((a - b) ** 2 for a, b in gaps) / len(gaps)), 9)

        chosen, last = [], float("inf")
        while common and pool - set(chosen):
            best = min((error([*chosen, r]), r) for r in pool - set(chosen))
            if best[0] >= last:
                break
            last, chosen = best[0], [*chosen, best[1]]
            out.append((min(pool), len(chosen), best[1], len(common), error([best[1]]), last))
    return sorted(out)


def test_blend_selection_equals_a_plain_search(spark):
    rng = random.Random(3)
    rows = []
    for pool, runs in enumerate([(1, 2, 3, 4), (10, 11), (20,), (30, 31, 32)]):
        for k in range(40):
            y = rng.uniform(0, 500)
            for run in runs:
                # The last pool is a chain: run 31 shares keys with both others, which share none.
                if pool == 3 and (run, k % 2) in ((30, 0), (32, 1)):
                    continue
                p = y * rng.uniform(0.5, 1.8) - 5 if run != 11 else rows[-1][3]
                rows += [(run, f"{pool}-{k}", y, p)] * (1 + (k == 7))
    rows += [(2, "0-3", 9.0, 1.0), (3, "0-5", None, 2.0), (4, "0-6", 3.0, nan), (40, "x", None, None)]
    got = select_blend(spark.createDataFrame(rows, "run_id long, data_id string, label double, prediction double")).collect()
    assert sorted((r.pool_id, r.step, r.run_id, r.n, round(r.run_rmsle, 9), round(r.blend_rmsle, 9)) for r in got) == plain_blend(rows)
    assert {r.pool_id for r in got} == {1, 10, 20}
    assert select_blend(spark.createDataFrame([], "run_id long, data_id string, label double, prediction double")).count() == 0
