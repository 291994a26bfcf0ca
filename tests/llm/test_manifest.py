"""The manifest against a plain recursive tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ludotheque.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each node the digests before and after it at each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            start = i - i % 8
            way.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])))
        nodes, at = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return (nodes or [None])[0], ways


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    found, subroots = [], []
    for lang in sorted(groups, key=lambda v: (v is not None, (v or "").encode())):
        leaves = sorted((r[0] is not None, r[0] or 0, digest(r)) for r in groups[lang])
        root, ways = tree([leaf for _, _, leaf in leaves])
        subroots.append(root)
        found.append([(i if has else None, leaf, root, way) for (has, i, leaf), way in zip(leaves, ways)])
    root, above = tree(subroots)
    return sorted(((i, leaf, subroot, root, [*way, *rest]) for part, rest in zip(found, above) for i, leaf, subroot, way in part), key=str)


def result(df):
    return sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"],
                    [(bytes(s["before"]).decode(), bytes(s["after"]).decode()) for s in r["path"]]) for r in df.collect()), key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("levels", [1, 3])
def test_groups_of_all_sizes(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** levels)
    rng = random.Random(1)
    sizes = {None: 9, "": 1, "a": 8, "b": 64, "é": 65, "z": 700, **{f"l{i}": 2 for i in range(7)}}
    rows = [(i * 7, rng.choice([None, "s"]), lang, rng.choice([None, 5]), f"é {i}") for lang, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert result(found) == expected(rows)
    good = found.select("root", manifest.folded(F.col("leaf"), F.col("path")).alias("own"),
                        manifest.folded(F.sha2("leaf", 256), F.col("path")).alias("other"))
    assert good.where("own <> root or other = root").count() == 0


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "s", "x", 1, ""), (1, "s", "x", 1, ""), (1, "s", "x", 1, "other"), (None, "s", "x", 1, "y" * 10 ** 6)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"place": F.lit("p"), "node": F.lit("n"), "root": F.lit(1)})
    found = manifest.manifest(docs, "place", "node")
    assert found.columns[-2:] == ["place", "node"] and found.where("place <> 'p' or node <> 'n'").count() == 0
    assert result(found) == expected(rows)
    assert result(manifest.manifest(docs.limit(1))) == expected(docs.limit(1).select("doc_id", "source", "lang", "n_chars", "text").collect())
    assert manifest.manifest(docs.where("false")).count() == 0
