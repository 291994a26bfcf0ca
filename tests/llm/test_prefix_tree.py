"""The prefix tree against one built node by node."""

import hashlib
import random

import numpy as np
import pytest

from ludotheque.llm import prefix_tree


def expected(rows, more=()):
    talks = {c: [] for c in more}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, own in talks.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      sum(len(n) == len(node) + 1 for n in below),
                      sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
                      sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("shard", [1 << 17, 7])
def test_random_talks(spark, monkeypatch, shard):
    """Invented chat turns of few words, so that many conversations start alike."""
    monkeypatch.setattr(prefix_tree.subtree_sums, "__defaults__", (shard,))
    monkeypatch.setattr(prefix_tree, "HOT_SHARE", 0.1)
    rng = random.Random(5)
    rows = [(conv, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hé", "", None, "longer text"]))
            for conv in range(-5, 60) for turn in range(rng.randrange(5))]
    rows += [(100 + i, t, "user", f"step {t}") for i in range(20) for t in range(4)]
    rows += [(200 + i, t, "user", "again") for i in range(2) for t in range(40 - i)]
    rows += [(300, None, "user", "hi"), (None, 1, "user", "nobody's")]
    rng.shuffle(rows)
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(7,), (999,), (-80,)], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, [7, 999, -80])


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (5000, 2), dtype=np.uint64)
    keys[:100, 0] = 5
    table = prefix_tree.SlotTable(np.concatenate([keys, keys[:700]]))
    assert sorted(table.slots(keys)) == [*range(5000)]
    assert (table.slots(keys + np.uint64(1)) == -1).all()
