"""Approximate figures against exact ones computed in plain Python."""

import math
import os
from collections import defaultdict

import pytest

from ludotheque.plans import rentals as P


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_renters_per_game_within_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    owner = {r.rental_id: r.user_id for r in spark.read.parquet(f"{base}/rentals.parquet").collect()}
    renters, lines = defaultdict(set), defaultdict(int)
    for r in spark.read.parquet(f"{base}/rental_lines.parquet").select("rental_id", "game_id").collect():
        lines[r.game_id] += 1
        u = owner.get(r.rental_id)
        if u is not None:
            renters[r.game_id].add(u)
    got = {r.game_id: (r.renters, r.lines) for r in P.renters_per_game_approx(spark, base).collect()}
    assert set(got) == set(lines)
    close = 0
    for g, (approx, n) in got.items():
        exact = len(renters[g])
        assert n == lines[g]
        if exact <= 100:
            assert approx == exact
        close += abs(approx - exact) <= 0.05 * max(exact, 1)
    assert close >= 0.95 * len(got)


def test_lateness_quantiles_within_rank_tolerance(spark, data_root):
    base = os.path.join(data_root, "odd")
    cat = {r.game_id: r.category for r in spark.read.parquet(f"{base}/games.parquet").collect()}
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{base}/rental_lines.parquet").collect():
        if r.returned_date is not None and r.due_date is not None:
            groups[cat.get(r.game_id)].append((r.returned_date - r.due_date).days)
    got = {r.category: r for r in P.days_late_quantiles(spark, base).collect()}
    assert set(got) == set(groups)
    for c, values in groups.items():
        values.sort()
        n = len(values)
        row = got[c]
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = max(0, math.ceil(q * n) - 1)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1
