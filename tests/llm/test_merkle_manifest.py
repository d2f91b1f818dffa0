"""The manifest against a tree that is built in one piece."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cobasket.llm.merkle_manifest import LEAF_COLUMNS, leaf_digest, prove

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes`` and, for each, the digests before and after it on every level."""
    steps = [[] for _ in nodes]
    owner = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(owner):
            first = at - at % 16
            steps[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 16])))
        owner = [at // 16 for at in owner]
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], steps


def plain_manifest(rows):
    """``(doc_id, leaf) -> subroot, root, digest of the siblings`` of rows of ``COLUMNS``."""
    sources = {}
    for row in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha("".join(fields)), row[0]))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(sources[s], key=lambda r: r[:3])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    out = {}
    for s, upper in zip(order, above):
        for (_, _, leaf, doc_id), steps in zip(sorted(sources[s], key=lambda r: r[:3]), trees[s][1]):
            out[doc_id, leaf] = (trees[s][0], root, sha("".join(a + b for a, b in steps + upper)))
    return out


def rows_of(sizes, seed=1):
    r = random.Random(seed)
    rows = [(i, source, r.choice(["en", None]), i % 7 or None, r.choice(["été", "A b", "", None])) for source, n in sizes.items() for i in range(n)]
    rows = [(j, *row[1:]) for j, row in enumerate(rows)]
    r.shuffle(rows)
    return rows


# Small blocks make the swaps run over several rounds.
@pytest.mark.parametrize("block_levels", [1, 3])
@pytest.mark.parametrize(
    "sizes",
    [{"one": 1}, {None: 3, "": 17, "b": 1, "B": 300, "é": 16}, {f"s{i}": i % 23 + 1 for i in range(40)} | {"hot": 700}],
)
def test_proofs_equal_the_plain_tree(spark, block_levels, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({"rank": F.lit(1), "place": F.lit(2), "digest": F.lit("x")})
    copy = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))  # made-up damage
    received = leaf_digest(*[copy if c == "text" else c for c in LEAF_COLUMNS])
    got = prove(docs.withColumn("leaf", leaf_digest(*LEAF_COLUMNS)).withColumn("received", received), block_levels).collect()
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], r["proof_sha256"]) for r in got} == plain_manifest(rows)
    damaged = {row[0] for row in rows if row[0] % 3 == 0 and row[4] == "A b"}
    assert {r["doc_id"] for r in got if not r["verified"]} == damaged
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a", None, None, "x"), (None, "a", None, None, "y"), (5, "a", None, None, "x"), (5, "a", None, None, "x")]
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("leaf", leaf_digest(*LEAF_COLUMNS)).withColumn("received", F.col("leaf"))
    got = prove(docs).collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert {r["root"] for r in got} == {v[1] for v in plain_manifest(rows).values()}
    assert prove(docs.limit(0)).count() == 0
