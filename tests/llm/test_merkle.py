"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from linkrank.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text) -> str:
    fields = [row[0], row[1], row[2], row[3], text]
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and the siblings of each first node level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            paths[i].append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


def expected(rows):
    """Per row: id, leaf, subroot, root, hash of the siblings, folded root."""
    trees: dict = {}
    for r in rows:
        trees.setdefault(r[1], []).append((r[0], leaf_of(r, r[4]), r))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subs = []
    for s in sources:
        trees[s].sort(key=lambda x: (x[0] is not None, x[0], x[1]))
        subs.append(climb([x[1] for x in trees[s]]))
    root, tops = climb([s[0] for s in subs])
    out = []
    for s, (subroot, paths), top in zip(sources, subs, tops):
        for (doc_id, leaf, r), path in zip(trees[s], paths):
            path = path + top
            text = r[4]
            if zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf_of(r, text)
            for left, right in path:
                node = sha(left + node + right)
            out.append((doc_id, leaf, subroot, root, sha("".join(a + b for a, b in path)), node, node == root))
    return sorted(out)


def test_proofs_match_a_recursive_tree(spark, tmp_path):
    sizes = {None: 1, "": 16, "Web": 300, "web": 17, "é": 4200, "x": 2} | {f"s{i}": 1 for i in range(20)}
    rows, doc = [], 0
    for source, n in sizes.items():
        for i in range(n):
            doc += 1
            text = None if i % 11 == 3 else "" if i % 11 == 4 else f"Text É {doc % 50} -"
            rows.append((doc * 7 % 100003, source, None if i % 3 else "en", None if i % 5 == 0 else i, text, "clash"))
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, tree string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in merkle.document_proofs(spark, str(tmp_path)).collect())
    assert got == expected(rows)
    # Only rows whose text lost an upper-case letter fail.
    assert {r[6] for r in got} == {True, False}


def test_one_document_is_its_own_root(spark, tmp_path):
    spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars int, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    [row] = merkle.document_proofs(spark, str(tmp_path)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("1:1----") and row.proof_sha256 == sha("") and row.verified


def test_empty_table_has_a_root_but_no_proofs(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, digest string")
    manifest = merkle.build_manifest(empty)
    assert manifest.root == sha("") and manifest.proofs().count() == 0


def test_repeated_rows_and_null_ids_have_proofs_of_their_own(spark):
    rows = [(None, "a", sha("1")), (5, "a", sha("2")), (5, "a", sha("2")), (5, "a", sha("0"))]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, "doc_id long, source string, digest string"))
    assert manifest.root == sha(sha("1") + "".join(sorted([sha("2"), sha("2"), sha("0")])))
    proofs = manifest.proofs().withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).collect()
    assert len(proofs) == 4 and {p.folded for p in proofs} == {manifest.root}


def test_proofs_of_chosen_rows_are_those_of_the_whole(spark):
    rows = [(i, "a" if i % 3 else "b", sha(str(i))) for i in range(1500)]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, "doc_id long, source string, digest string"))
    everything = {r.doc_id: r for r in manifest.proofs().collect()}
    assert len(everything) == 1500
    chosen = {r.doc_id: r for r in manifest.proofs(F.col("doc_id").isin(7, 9, 1400)).collect()}
    assert chosen == {i: everything[i] for i in (7, 9, 1400)}
