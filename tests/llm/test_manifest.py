"""The table manifest against a plain Merkle tree of the same rows."""

from hashlib import sha256
from zlib import crc32

from tabgate.llm import manifest, queries


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes, arity):
    """The last node, and each leaf's steps (slot, run) up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for path, place in zip(paths, at):
            path.append((place % arity, runs[place // arity]))
        nodes, at = [h(*run) for run in runs], [place // arity for place in at]
    return nodes[0], paths


def fold(digest, path):
    for slot, run in path:
        digest = h(*run[:slot], digest, *run[slot + 1 :])
    return digest


def expected(rows, arity):
    """For each row (group, id, leaf): its leaf, subroot, root and path."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted([r for r in rows if r[0] == g], key=lambda r: (r[1] is not None, r[1], r[2])) for g in groups}
    trees = {g: tree([r[2] for r in members[g]], arity) for g in groups}
    root, tops = tree([trees[g][0] for g in groups], arity)
    return [(r[1], r[2], trees[g][0], root, path + top) for g, top in zip(groups, tops) for r, path in zip(members[g], trees[g][1])]


def test_whole_table(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in queries.table_manifest(spark, sf001).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    wanted = expected([(d.lang, i, leaf(i, d.source, d.lang, d.n_chars, d.text)) for i, d in docs.items()], 8)
    assert len(rows) == len(wanted)
    for doc_id, own, subroot, root, path in wanted:
        d, row = docs[doc_id], rows[doc_id]
        text = d.text.translate(lower) if crc32(str(doc_id).encode()) % 3 == 0 else d.text
        proof = h(*[x for slot, run in path for i, x in enumerate(run) if i != slot])
        folded = fold(leaf(doc_id, d.source, d.lang, d.n_chars, text), path)
        assert tuple(row) == (doc_id, own, subroot, root, proof, folded, folded == root)
    assert 0 < sum(r.verified for r in rows.values()) < len(rows)


def check(spark, rows, arity):
    df = spark.createDataFrame(rows, "n long, kind string, path string, digest string")
    got = manifest.build_manifest(df.repartition(5), ["n", "path"], row_id="n", group="kind", arity=arity, keep=["digest"])
    found = [(r.n, r.leaf.hex(), r.subroot.hex(), r.root.hex(), [(s.slot, [d.hex() for d in s.run]) for s in r.path]) for r in got.collect()]
    wanted = expected([(kind, n, leaf(n, text)) for n, kind, text, _ in rows], arity)
    assert sorted(map(repr, found)) == sorted(map(repr, wanted))


def test_sizes_nulls_ties_and_clashing_names(spark):
    rows = [(i % 60 or None, "main", f"text {i}", "kept") for i in range(75)]
    rows += [(1, None, None, None), (2, None, "", "x"), (3, "é", "a\nb", "x"), (4, "a", "same", "x"), (4, "a", "same", "x"), (4, "a", "other", "x")]
    check(spark, rows, 3)
    check(spark, rows[:64], 2)


def test_trees_of_several_blocks(spark, monkeypatch):
    rows = [(i, "main" if i % 4 else "small", f"text {i}", "kept") for i in range(75)]
    rows += [(1, None, None, None), (5, "one", "", "x")]
    monkeypatch.setattr(manifest, "BLOCK", 4)
    check(spark, rows, 2)
    check(spark, rows, 3)


def test_few_joins_however_deep_the_trees(spark, sf001):
    plan = queries.table_manifest(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 4


def test_one_row_and_none(spark):
    rows = [(7, "main", "x" * 300_000, "kept")]
    check(spark, rows, 8)
    none = spark.createDataFrame([], "n long, kind string")
    assert manifest.build_manifest(none, ["n"], row_id="n", group="kind").count() == 0
