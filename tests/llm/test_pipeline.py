"""All stages in a row, on rows whose extra columns have the operators' names."""

import corpus_pipeline

NAMES = ("kept", "size", "row_key", "copies", "n_words", "group_size", "other_columns")


def prose(seed):
    # Short common words and longer ones, few of them repeated.
    return " ".join(f"the {seed}{i * 7919 % 10007} of word{i}{seed}" for i in range(60))


def test_stages_keep_the_columns_of_their_input(spark):
    texts = [prose(c) for c in "abcdefgh"]
    rows = [(i, t, "en", "s", *["mine"] * len(NAMES)) for i, t in enumerate(
        [*texts, texts[0], texts[1] + " end", "too short", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                 + ", ".join(f"{n} string" for n in NAMES))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").collect()
        assert {tuple(r) for r in kept} <= set(rows) and kept


def test_every_clean_text_reaches_the_sequences_once(spark, scratch):
    texts = [prose(c) for c in "abcdefgh"]
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate([*texts, texts[0], texts[1] + " end", "short"])],
                          "doc_id long, text string, lang string, source string").write.parquet(
                              f"{scratch}/documents.parquet")
    held = [p.doc_id for r in corpus_pipeline.run(spark, scratch).collect() for p in r.pieces]
    assert len(held) == len(set(held)) == 8 and set(range(2, 8)) < set(held)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(
        f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
