"""The manifest against a tree built plainly in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sluice.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """(top, siblings of each leaf from the bottom up as (left, right))."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            steps[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            at[i] = place // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


def expected(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r[1], []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        found = sorted((r[0] is not None, r[0] or 0, leaf(*r), r[4]) for r in sources[s])
        trees[s] = found, *tree([f[2] for f in found])
    root, upper = tree([trees[s][1] for s in order])
    out = []
    for s, above in zip(order, upper, strict=True):
        found, top, steps = trees[s]
        for f, below in zip(found, steps, strict=True):
            out.append((f[1] if f[0] else None, f[2], top, root, h(*[a + b for a, b in below + above])))
    return sorted(out, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, _tree string"


@pytest.mark.parametrize("n", [1, 3, 4, 800])
def test_manifest_equals_a_plain_tree(spark, n):
    # Nulls, empty texts, repeated rows and ids, one large source, other scripts; a column with an inner name.
    rows = [(i, "big" if i % 3 else f"é{i % 7}", "en", i, f"text {i}\nend") for i in range(n)]
    if n > 4:
        rows += [(None, None, None, None, None), (5, "big", None, 0, ""), (5, "big", None, 0, ""), (7, None, "de", 3, "üß\n" * 30_000), (8, "", "de", 1, "x")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    lost = docs.withColumn("copy", F.translate("text", "\n", ""))
    found = merkle.check_copies(lost, {"text": "copy"}).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found), key=str) == expected(rows)
    whole = {leaf(*r) for r in rows if "\n" not in (r[4] or "")}
    assert all(r.verified == (r.leaf in whole) == (r.folded_root == r.root) for r in found)


def test_empty_table_has_no_manifest(spark):
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
