"""Vector codes against a plain search of all entries."""

import numpy as np
import pytest

from molarflow.llm.vector_codes import (DistanceTree, add_label_error, codebooks_digest,
                                        encode_vectors, learn_codebooks)


def by_hand(rows, parts, entries, rounds, scale=4096):
    """Codes and errors by comparing every part with every entry."""
    usable = sorted((i, v, label) for i, v, label in rows
                    if v is not None and all(x is not None and np.isfinite(x) for x in v))
    cut = {i: np.split(np.array([int(np.floor(scale * x)) for x in v]), parts) for i, v, _ in usable}
    books = [[cut[i][p].tolist() for i, _, _ in usable[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(e, part.tolist())), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for i in cut:
                members.setdefault(nearest(book, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [np.sum(members[n], axis=0).tolist() if n in members else e for n, e in enumerate(book)]
            books[p] = [[x // len(members[n]) for x in e] if n in members else e
                        for n, e in enumerate(books[p])]
    found = {}
    for i in cut:
        best = [nearest(b, part) for b, part in zip(books, cut[i])]
        found[i] = ("".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best))
    return books, found


def test_tree_finds_the_lowest_of_the_nearest_entries():
    random = np.random.default_rng(1)
    # Few different values, so that many distances are equal.
    entries, queries = random.integers(-3, 4, (200, 3)), random.integers(-4, 5, (500, 3))
    squares = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
    distance, entry = DistanceTree(entries).nearest(queries)
    assert (distance == squares.min(axis=1)).all()
    assert (entry == squares.argmin(axis=1)).all()


def test_codes_match_a_plain_search(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(0, 1, 8).round(1).tolist(), i % 3 or None) for i in range(60)]
    rows += [(100, None, 1), (101, [None] * 8, 1), (102, [float("nan")] * 8, 2), (103, [float("inf")] * 8, 2),
             (104, rows[5][1], 1), (105, rows[5][1], None), (-1, [0.1] * 8, None), (106, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    books = learn_codebooks(df, parts=4, entries=7, rounds=3)
    expected_books, expected = by_hand([r for r in rows if r[1] != []], 4, 7, 3)
    assert books == expected_books
    got = add_label_error(encode_vectors(df, books)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected
    for r in got:
        assert r.label_error == sum(x.error for x in got if x.label == r.label)
    assert len(codebooks_digest(books)) == 64


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    one = spark.createDataFrame([(4, [0.5] * 8, None)], schema)
    books = learn_codebooks(one)
    assert [r.code for r in encode_vectors(one, books).collect()] == ["00" * 8]
    none = one.limit(0)
    assert encode_vectors(none, learn_codebooks(none)).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        learn_codebooks(spark.createDataFrame([(1, [0.5] * 7, None)], schema))
