"""Manifest roots and proofs against a tree built in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from molarflow.llm import manifest
from molarflow.llm.manifest import fold_proof, leaf_hash, merkle_manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_leaf_hash_counts_bytes_and_tells_null_from_empty(spark):
    row = spark.range(1).select(leaf_hash(F.lit(12), F.lit(None).cast("string"), F.lit(""), F.lit("é"))
                                .alias("h")).first()
    assert row.h == digest("2:12", "-", "0:", "2:é")


def test_proofs_lead_to_the_root(spark, monkeypatch):
    # Subtrees of nine nodes, so that few rows span several stored levels.
    monkeypatch.setattr(manifest, "STEP", 2)
    rows = [(i, "big", 0) for i in range(100)] + [(i, None, 0) for i in (3, 1, None)] + [(5, "a", 7)]
    rows += [(7, "twice", 1), (7, "twice", 1), (7, "twice", 2)]
    df = (spark.createDataFrame(rows, "doc_id long, source string, place int")
          .withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("place"))).repartition(5))
    got = merkle_manifest(df).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows) and {r.place for r in got} == {0, 1, 2, 7}

    trees = {}
    for r in got:
        trees.setdefault(r.source, []).append(r)
    subroots = {s: tree_root([r.leaf for r in sorted(some, key=lambda r: (
        r.doc_id is not None, r.doc_id or 0, r.leaf))]) for s, some in trees.items()}
    root = tree_root([subroots[s] for s in (None, "a", "big", "twice")])
    for r in got:
        assert (r.subroot, r.root, r.folded) == (subroots[r.source], root, root)
    # A changed leaf leads elsewhere.
    assert merkle_manifest(df).where(fold_proof(F.lit("0"), F.col("proof")) == F.col("root")).isEmpty()


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, leaf string")
    only = merkle_manifest(df).first()
    assert (only.subroot, only.root, only.proof) == ("x", "x", [])
    assert merkle_manifest(df.limit(0)).collect() == []
