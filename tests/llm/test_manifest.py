"""The Merkle manifest against a plain tree of lists."""

import hashlib
import random

import pytest

from tidemark.llm import manifest

COLUMNS = "doc_id bigint, source string, lang string, n_chars int, text string, tree string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes, fanout):
    """All levels of a tree, from its leaves to its top."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k : k + fanout]) for k in range(0, len(found[-1]), fanout)])
    return found


def siblings(tree, at, fanout):
    for level in tree[:-1]:
        run = at // fanout * fanout
        yield from (x for k, x in enumerate(level[run : run + fanout], run) if k != at)
        at //= fanout


def plain(rows, fanout):
    leaves, trees = {}, {}
    for row in rows:
        leaves[row[0]] = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
    order = sorted({row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode()))
    for lang in order:
        trees[lang] = levels([leaves[r[0]] for r in sorted(rows) if r[2] == lang], fanout)
    upper, found = levels([trees[lang][-1][0] for lang in order], fanout), {}
    for lang in order:
        for at, row in enumerate(sorted(r for r in rows if r[2] == lang)):
            proof = [*siblings(trees[lang], at, fanout), *siblings(upper, order.index(lang), fanout)]
            found[row[0]] = (leaves[row[0]], digest(*proof), trees[lang][-1][0], upper[-1][0])
    return found


@pytest.mark.parametrize(("count", "fanout"), [(1, 2), (2, 2), (45, 2), (700, 2), (700, 3)])
def test_manifest_equals_plain_tree(spark, monkeypatch, count, fanout):
    monkeypatch.setattr(manifest, "BLOCK", 8)  # several blocks above each other with few rows
    rng = random.Random(count)
    rows = [(3 * k, rng.choice(["web", "", None]), rng.choice(["en", "en", "en", "de", "é", None]), rng.choice([k, None]), rng.choice([f"text {k}", "", None, "é" * 9]), "clashes") for k in range(count)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, COLUMNS)
    built = manifest.build_manifest(documents, fanout=fanout).checkpoint()
    found = {r.doc_id: (r.leaf, r.proof, r.subroot, r.root) for r in built.withColumn("proof", manifest.proof_digest(built["path"])).collect()}
    assert found == plain([r[:5] for r in rows], fanout)
    changed = spark.createDataFrame([(*r[:4], "other" if r[0] % 2 else r[4], r[5]) for r in rows], COLUMNS)
    assert {r.doc_id: r.verified for r in manifest.verify(changed, built).collect()} == {r[0]: r[0] % 2 == 0 for r in rows}


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", "en", 3, "abc", "")] * 3 + [(None, None, None, None, None, None), (2**40, "a", "en", 3, "x" * 1_000_000, "")]
    built = manifest.build_manifest(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(built) == 5 and len({r.root for r in built}) == 1
    assert manifest.build_manifest(spark.createDataFrame([], COLUMNS)).count() == 0
