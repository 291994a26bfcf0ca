"""The stages in a row: each leaves a table that the next can take."""

import hashlib

import corpus_pipeline
from ludotheque.llm import queries
from ludotheque.session import materialize


SENTENCES = {"en": "the cat sat on the mat with the other hat ", "fr": "le chat est assis sur la table avec le toit ",
             "de": "die katze sitzt auf der matte und schläft nicht ", "fi": "kissa istuu matolla eikä nuku yöllä koskaan ",
             "pl": "kot siedzi na macie i nie śpi przez całą noc "}


def test_a_text_in_many_languages_is_kept(spark):
    rows = [(i, text * 12, lang) for i, (lang, text) in enumerate([*SENTENCES.items()] * 40)]
    rows += [(1000, "".join((text * 12)[:512] for text in SENTENCES.values()), None), (1001, "123 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows} - {1001}


def test_without_labels_all_texts_with_a_letter_are_kept(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_stages(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = queries.documents(spark, base)
    before = docs.count()
    texts = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, base))
        if name != "tokens":
            assert docs.columns == queries.documents(spark, base).columns
            texts = {r["doc_id"]: r["text"] for r in docs.collect()}
            if name != "mix":
                assert 0.5 * before < len(texts) <= before
    rows = docs.collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    assert all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows)


def test_own_columns_are_kept(spark):
    """Columns with the names of results that stages compute."""
    rows = [(i, f"{text * 3}{i}", lang, "s", i, -i, f"mine {i}", 7, i) for i, (lang, text) in enumerate([*SENTENCES.items()] * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines long, n_dropped long, "
                                       "lang_pred string, score long, size long")
    own = {r[0]: r[4:] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        found = docs.collect()
        assert found and all(tuple(r)[4:] == own[r["doc_id"]] for r in found), name


def test_an_empty_table_passes_all_stages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
    assert docs.count() == 0
