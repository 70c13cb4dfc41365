"""Languages of held-out texts, and of texts that say nothing."""

import random

import pytest

from logweave.llm.language import UNKNOWN, LanguageModel, fit_languages, identify_languages

# Syllables of three made-up languages.
SYLLABLES = {"aa": "ka to mi ruve sol anti pe".split(), "bb": "schtz ung ver ein lich pf er".split(), "cc": "ção nhe ões lha quer um já".split()}


def text(lang, words, seed):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words)).capitalize()


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, text(lang, 80, k), lang) for lang in SYLLABLES for k in range(60)]
    rows += [(999, "123 456", "digits"), (1000, None, "aa"), (1001, text("aa", 50, "x"), None)]
    return fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def identify(spark, model, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, batch string")
    return {r.doc_id: r for r in identify_languages(docs, model).collect()}


def test_held_out_texts(spark, model):
    assert sorted(model.samples) == sorted(SYLLABLES)
    truth = [(lang, n) for lang in SYLLABLES for n in (5, 20, 100, 3000)] * 10
    found = identify(spark, model, [(k, text(lang, n, f"new{k}"), 0.5, "x") for k, (lang, n) in enumerate(truth)])
    right = [found[k].lang_pred == lang for k, (lang, _) in enumerate(truth)]
    assert sum(right) >= 0.98 * len(truth)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert all(found[k].sure and right[k] for k, (_, n) in enumerate(truth) if n >= 100)


def test_texts_without_letters_or_languages(spark, model):
    found = identify(spark, model, [(1, None, None, None), (2, "", None, None), (3, "12 + 30 = 42 !\n", None, None), (4, "́", None, None), (5, "x", None, None)])
    assert [found[k].lang_pred == UNKNOWN for k in range(1, 6)] == [True, True, True, True, False]
    assert not found[5].sure and found[1].score == 0
    assert identify(spark, LanguageModel({}), [(1, "words", None, None)])[1].lang_pred == UNKNOWN


def test_no_labelled_documents(spark):
    assert fit_languages(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")).samples == {}


def test_the_commoner_language_wins_a_tie(spark):
    rows = [(k, "same words", "rare" if k == 0 else "zz") for k in range(5)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), passages=1)
    assert identify(spark, model, [(1, "same words", None, None)])[1].lang_pred == "zz"
