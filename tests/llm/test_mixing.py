"""Source mixing: targets by brute force, and who is taken how often."""

from collections import defaultdict

from molarflow.llm import mixing


def fill(sizes, weights, most):
    """Targets by handing out excess until no source is above its limit."""
    total, order = sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        above = {s for s in sizes if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def rows_of(source_sizes):
    return [(i, s, " ".join(["w"] * n)) for i, (s, n) in enumerate(source_sizes)]


def test_targets_and_words_taken(spark):
    data = [("a", 5 + i % 40) for i in range(60)] + [("b", 1 + i % 90) for i in range(900)] + [
        (None, 1 + i % 7) for i in range(300)] + [("c", 0), ("a", 3000)]
    df = spark.createDataFrame(rows_of(data), "doc_id long, source string, text string")
    rows = mixing.mix_sources(df).collect()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == data[r.doc_id][1] and 0 <= r.copies <= 3 and r.taken == r.size * r.copies
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    expected = fill(sizes, (5, 2, 1), 3)
    for r in rows:
        assert abs(r.target - expected[r.source]) < 1e-6 * sum(sizes.values())
    for s, n in taken.items():
        assert abs(n - expected[s]) <= longest[s]
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(df.repartition(7)).collect()))


def test_inclusion_rates_follow_each_document(spark):
    """Among many documents, those of a size are taken at that size's chance."""
    data = [("a", (4, 16, 64)[i % 3]) for i in range(9000)] + [("b", 50)] * 9000
    df = spark.createDataFrame(rows_of(data), "doc_id long, source string, text string")
    for favour in (0.5, 0.0):
        rows = mixing.mix_sources(df, weights=(1, 5), favour=favour).where("source = 'a'").collect()
        need = rows[0].target
        assert need < rows[0].source_size  # no whole copies: a copy is a draw
        scale = need / sum(r.size ** (1 + favour) for r in rows)
        for size in (4, 16, 64):
            some = [r.copies for r in rows if r.size == size]
            assert abs(sum(some) / len(some) - scale * size ** favour) < 0.03


def test_large_documents_can_be_certain(spark):
    data = [("a", 10_000)] + [("a", 1)] * 9000 + [("b", 1000)] * 10
    df = spark.createDataFrame(rows_of(data), "doc_id long, source string, text string")
    rows = mixing.mix_sources(df, weights=(1, 1), favour=1.0).where("source = 'a'").collect()
    assert [r.copies for r in rows if r.size > 1] == [1]
    assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1
