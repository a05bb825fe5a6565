"""Operators against brute force on small tables with odd rows."""

import collections
import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from molarflow.llm import common, exact_dedup, mixing, near_dedup, packing, quality_rules, token_files
from molarflow.llm.tokens import TextEncoder, tokenizer_json
from molarflow.session import fresh_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i % 97} of the{i % 13} text" for i in range(60))
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string"

# Null, empty, white space only, repeated rows, ties, near copies, a very long
# text, and extra columns whose names clash with those of the results.
ROWS = [
    (1, PROSE, "en", "a"), (2, PROSE + " end", "en", "a"), (3, PROSE.replace(" ", "  "), "en", "b"),
    (3, PROSE.replace(" ", "  "), "en", "b"), (4, None, None, None), (5, "", "en", "b"),
    (6, " \t\n", "xx", "c"), (7, "one two", "de", "c"), (8, "One  two", "de", None),
    (9, "a b c " * 30, "en", "d"), (10, "x y\nx y\n\nz 中 <|endoftext|> 'tis", "fr", "d"),
    (11, " ".join(f"w{i}" for i in range(30_000)), "en", "a"), (12, "###### " * 80, "en", "d"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def texts():
    return {r[0]: r[1] or "" for r in ROWS}


def test_exact_duplicates(docs, none):
    found = exact_dedup.exact_duplicates(docs).collect()
    groups = collections.defaultdict(list)
    for doc, text, *_ in ROWS:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc))
    assert len(found) == len(ROWS)
    for r in found:
        key = "".join(WORD.findall(texts()[r.doc_id]))
        assert (r.keep_id, r.group_size) == (min(groups[key])[1], len(groups[key]))
        assert r.text_sha256 == hashlib.sha256(key.encode()).hexdigest()
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_exact_duplicates_of_a_text_that_fills_most_of_the_table(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, concat('t', id), 'same') as text")
    found = exact_dedup.exact_duplicates(rows)
    assert found.where("kept").count() == 1001
    assert found.where("group_size = 2000 and keep_id = 1").count() == 2000


def test_near_duplicates(docs, none):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width=4).collect()}
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 1, 1]
    assert found[7].component_id == found[8].component_id == 7
    assert all(found[i].component_id == i and found[i].kept for i in (4, 5, 6, 9, 10, 11, 12))
    assert found[4].n_shingles == found[6].n_shingles == 0 and found[7].n_shingles == 1
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    other = " ".join(f"other{i}" for i in range(100))
    rows = [(1, PROSE), (2, PROSE + " end"), (2, other), (3, other + " end"),
            (None, "x " + PROSE[::-1]), (None, "x " + PROSE[::-1] + " end"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()]
    assert len(left) == 4 and {rows[0], rows[2], rows[6]} < set(left)


def test_groups_compared_block_by_block_are_the_same(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i % 40 + 1] + ["x"] * (i % 3) + base[i % 40 + 1:])) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    whole = near_dedup.near_duplicates(df).orderBy("doc_id").collect()
    assert whole == near_dedup.near_duplicates(df, block_shingles=4_000).orderBy("doc_id").collect()
    assert {r.component_id for r in whole} == {0}


def test_source_mix(docs, none):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(ROWS) and all(r.taken <= 3 * r["size"] for r in found)
    assert all(r["size"] == len(WORD.findall(texts()[r.doc_id])) for r in found)
    total = sum(r["size"] for r in found)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(total)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(none).count() == 0


def test_source_mix_meets_its_targets(spark):
    df = spark.range(6000).selectExpr(
        "id as doc_id", "repeat('w ', int(id % 50) + 1) as text", "concat('s', id % 3) as source")
    rows = mixing.mix_sources(df).groupBy("source", "target").sum("taken").collect()
    assert len(rows) == 3 and all(abs(r["sum(taken)"] - r.target) <= 50 for r in rows)


def test_encoder_agrees_with_the_library():
    encoder = TextEncoder(tokenizer_json())
    odd = ["a  b", "a \n b ", "it's  don't", "x\n\ny", "é中 a b", "A.\nB 3.5, ###", " ", "\x1c x"]
    every = [*texts().values(), *odd]
    assert encoder.encode_all(every) == [encoder.whole(text) for text in every]
    assert encoder.encode_all([]) == []


def test_token_files_round_trip(spark, docs, none):
    encoder = TextEncoder(tokenizer_json())
    for df, rows in ((docs, ROWS), (none, [])):
        path = fresh_work_dir(spark, "token-test")
        token_files.write_token_files(df, path, tokenizer_json())
        found = token_files.token_checksums(token_files.read_token_files(spark, path)).collect()
        start = 0
        for (doc, text, *_), r in zip(rows, sorted(found, key=lambda r: (r.doc_id, r.start)), strict=True):
            ids = encoder.whole(text or "") + bytes(4)
            assert tuple(r) == (doc, start, len(ids) // 4, zlib.crc32(ids))
            start += len(ids) // 4


def test_packed_sequences_hold_every_document(spark, docs, none):
    pieces = common.stored(packing.token_pieces(docs, tokenizer_json(), 64), "pieces")
    rows = packing.packed_sequences(pieces, 64, lots=2).collect()
    placed = []
    for r in rows:
        assert [p.offset for p in r.pieces] == [sum(p.length for p in r.pieces[:i]) for i in range(len(r.pieces))]
        placed += [(p.doc_id, p.piece, r.ids[p.offset:p.offset + p.length]) for p in r.pieces]
    found, cut = collections.defaultdict(list), pieces.orderBy("row_key", "piece").collect()
    assert sorted(placed) == sorted((r.doc_id, r.piece, r.ids) for r in cut)
    for r in cut:
        found[r.row_key] += r.ids
    encoder = TextEncoder(tokenizer_json())
    whole = [encoder.whole(t or "") + bytes(4) for _, t, *_ in ROWS]
    assert sorted(whole) == sorted(b"".join(i.to_bytes(4, "little") for i in x) for x in found.values())
    assert all(len(r.ids) <= 64 for r in rows) and len({r.sequence_id for r in rows}) == len(rows)
    assert len(rows) <= 1.05 * sum(len(r.ids) for r in rows) / 64 + 2
    assert packing.pack_documents(none, tokenizer_json()).count() == 0
    assert packing.pack_sequences(none, tokenizer_json()).count() == 0


def test_a_lot_of_many_sequences_keeps_every_piece(spark):
    pieces = spark.range(4 * packing.SEQUENCES).selectExpr(
        "id row_key", "id doc_id", "0 piece", "20 + id * 7 % 30 length").selectExpr(
        "*", "transform(sequence(1, length), i -> int(doc_id * 100 + i)) ids")
    rows = packing.packed_sequences(pieces, 64).collect()
    placed = {p.doc_id: r.ids[p.offset:p.offset + p.length] for r in rows for p in r.pieces}
    assert placed == {r.doc_id: r.ids for r in pieces.collect()}
    assert packing.SEQUENCES < len(rows) == len({r.sequence_id for r in rows})
    assert all(len(r.ids) == sum(p.length for p in r.pieces) <= 64 for r in rows)


def test_pipeline_ends_in_sequences_with_their_tokens(spark, docs):
    encoder = TextEncoder(tokenizer_json())
    whole = {(doc, encoder.whole(text or "") + bytes(4)) for doc, text, *_ in ROWS}
    parts = collections.defaultdict(dict)
    for r in corpus_pipeline.pack(spark, docs.dropDuplicates(["doc_id"]), "").collect():
        assert len(r.ids) == sum(p.length for p in r.pieces) <= 2048
        for p in r.pieces:
            parts[p.doc_id][p.piece] = r.ids[p.offset:p.offset + p.length]
    assert whole == {(doc, b"".join(i.to_bytes(4, "little") for k in sorted(x) for i in x[k]))
                     for doc, x in parts.items()}


def test_quality_measures(docs, none):
    for r in quality_rules.judge_quality(quality_rules.measure_quality(docs)).collect():
        text = texts()[r.doc_id]
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge_quality(quality_rules.measure_quality(none)).count() == 0
