"""Fingerprints from lexicon words."""

import random

from molarflow.llm.common import stored
from molarflow.llm.lexicon_fingerprints import build_lexicon, fingerprint_texts, likeness


def marks_of(spark, texts, corpus=None):
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    lexicon = stored(build_lexicon(docs if corpus is None else spark.createDataFrame(
        [(t,) for t in corpus], "text string"), least_idf=0.5, most_idf=6.0), "lexicon")
    return {r.n: r.marks for r in fingerprint_texts(docs, lexicon).collect()}


def test_lexicon_is_the_band_of_document_frequency(spark):
    docs = spark.createDataFrame([("all Some",), ("all some some",), ("all",), ("all once",), (None,), ("",)],
                                 "text string")
    # ln(6/4) = 0.41, ln(6/2) = 1.10, ln(6/1) = 1.79
    found = build_lexicon(docs, least_idf=0.5, most_idf=1.5).collect()
    assert [r.word for r in found] == ["some"] and len(found[0].slots) in (1, 2)


def test_equal_texts_agree_and_edits_change_little(spark):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(chance.choices(words, k=300)) for _ in range(60)]
    edited = texts[0].split()
    edited[:15] = chance.choices(words, k=15)
    odd = [None, "", " \n", "zzz unseen", "ZZZ  unseen", "other unseen"]
    marks = marks_of(spark, [*texts, texts[0].upper(), " ".join(edited), *odd], texts)
    assert marks[60] == marks[0] and marks[62] == marks[63] == marks[64] == []
    assert marks[65] == marks[66] != marks[67] and len(marks[65]) == 1
    pairs = spark.createDataFrame([(marks[0], marks[61]), (marks[0], marks[1]), (marks[65], marks[67]),
                                   (marks[62], marks[63])], "a array<string>, b array<string>")
    near, far, unseen, empty = [r[0] for r in pairs.select(likeness(pairs.a, pairs.b)).collect()]
    assert near > 0.6 and far < 0.2 and unseen == 0 and empty == 1
