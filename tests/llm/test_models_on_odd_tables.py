"""The toxicity and language models on tables that lack rows, labels or words; all texts are made up."""

from __future__ import annotations

from shoplytics.llm import language, subwords, toxicity

DOCS = "doc_id long, text string, lang string, score double, runs int"


def test_toxicity_without_words_or_labels_marks_nothing(spark):
    docs = spark.createDataFrame([(1, "12 !", "x", 1.0, 1), (2, "?", "x", 1.0, 1), (3, None, None, None, None), (None, "words", "x", 1.0, 1)], DOCS)
    for rows in ([(1, 1), (2, 0)], [(1, 1)], []):
        model = toxicity.train(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert {r.predicted for r in toxicity.with_toxicity(docs, model).collect()} == {0}
        assert toxicity.with_toxicity(docs.where("doc_id < 0"), model).count() == 0


def test_toxicity_learns_from_a_table_with_repeated_and_missing_labels(spark):
    rows = [(i, f"some plain words {'grumblefart' * (i % 2)} here {i}", "x", 1.0, 1) for i in range(80)]
    labels = [(i, i % 2) for i in range(80)] * 2 + [(None, 1), (3, None), (5, 0), (7, 9)]
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(r.predicted == r.doc_id % 2 for r in toxicity.with_toxicity(docs, model).collect())


def test_language_without_rows_or_languages_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None, 1.0, 1), (2, None, "en", 1.0, 1)], DOCS)
    for known in (docs, docs.where("doc_id < 0")):
        model = language.train(known)
        assert {(r.lang_pred, r.score) for r in language.with_language(docs, model).collect()} == {("und", 0.0)}
        assert language.with_language(docs.where("doc_id < 0"), model).count() == 0


def test_language_is_learned_from_a_table(spark):
    rows = [(i, ("the cat and the dog " if i % 2 else "le chat et le chien ") * 5, "en" if i % 2 else "fr", 1.0, 1) for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, "the dog", "en", 1.0, 1)], DOCS)
    got = language.with_language(docs, language.train(docs)).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_each_word_has_one_lexicon_entry_wherever_it_stands():
    words = subwords.read_words(["extraordinary cats see Extraordinary dogs", "dogs"])
    entry = subwords.whole_words(words).tolist()
    assert entry[0] == entry[3] and entry[4] == entry[5] and len(set(entry)) == 4
    assert max(entry) < subwords.BUCKETS
