"""Language and quality models: accuracy on texts held out of the fit, and odd rows."""

import numpy as np

from tunesift.llm.language import identify_languages, train_language_model
from tunesift.llm.quality import grade_documents, train_grade_model

#: Made-up syllables, so that texts have the look of a language without saying anything.
SYLLABLES = {"en": ["the", "ing", "th", "er", "and", "wh"], "de": ["sch", "ung", "ein", "ü", "ich", "keit"],
             "fr": ["eau", "é", "tion", "oi", "que", "è"], "es": ["ción", "ado", "ñ", "os", "que", "ll"]}
BAD = ["rotten", "vile"]  # made-up stand-ins for toxic words


def _text(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(0)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 60)]
    train = spark.createDataFrame(rows[:160] + [(900, None, "en"), (901, "words", None)], "doc_id long, text string, lang string")
    model = train_language_model(train)
    odd = [(-1, None, "x"), (-2, "", "x"), (-3, "12 !?", "x"), (-4, _text(rng, "de", 200_000), "x"), (None, "the", "x")]
    held = spark.createDataFrame(rows[160:] + odd, "doc_id long, text string, lang_pred string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(held, model).collect()}
    assert np.mean([got[i][0] == lang for i, _, lang in rows[160:]]) > 0.95
    assert [got[i] for i in (-1, -2, -3)] == [("und", 0.0)] * 3 and got[-4][0] == "de"
    assert all(0 <= score <= 1 for _, score in got.values())


def test_texts_in_no_known_language_do_not_fit(spark):
    rng = np.random.default_rng(2)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 60)]
    model = train_language_model(spark.createDataFrame(rows[:160], "doc_id long, text string, lang string"))
    letters = list("abcdefghijklmnopqrstuvwxyz")
    strange = ["Η γλώσσα είναι παλιά και όμορφη", *(" ".join("".join(rng.choice(letters, 6)) for _ in range(n)) for n in (3, 50))]
    held = [*rows[160:], *((-1 - i, text, None) for i, text in enumerate(strange))]
    judged = identify_languages(spark.createDataFrame(held, "doc_id long, text string, fit string"), model).collect()
    assert all((r["fit"] > 0) == (r["doc_id"] >= 0) for r in judged)


def test_languages_without_labels_or_rows(spark):
    schema = "doc_id long, text string, lang string"
    assert train_language_model(spark.createDataFrame([(1, "a", None)], schema)) is None
    docs = spark.createDataFrame([(1, "some text", None)], schema)
    assert identify_languages(docs, None).first()["lang_pred"] == "und"
    assert identify_languages(docs.where("false"), None).count() == 0


def test_grades_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    rows, grades = [], []
    for i in range(900):
        words = _text(rng, "en").split()
        if i % 3 == 0:
            words[int(rng.integers(30))] = str(rng.choice(BAD))
        rows.append((i, ("*** " if i % 3 == 1 else " ").join(words), "x"))
        grades.append((i, i % 3))
    docs = spark.createDataFrame(rows + [(-1, None, "x"), (-2, "", "x")], "doc_id long, text string, selected string")
    ratings = spark.createDataFrame([*grades[:700], (700, None), (None, 2)], "doc_id long, grade int")
    got = {r["doc_id"]: r for r in grade_documents(docs, train_grade_model(docs, ratings), wanted=2).collect()}
    assert len(got) == 902
    assert np.mean([got[i]["selected"] == (i % 3 == 2) for i in range(700, 900)]) > 0.95
    assert np.mean([abs(got[i]["expected_grade"] - i % 3) < 0.5 for i in range(700, 900)]) > 0.9
    assert got[-1]["tail_probability"] == got[-2]["tail_probability"]


def test_grades_without_ratings_or_rows(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert train_grade_model(docs, none) is None
    row = grade_documents(docs, None, wanted=2).first()
    assert (row["expected_grade"], row["selected"]) == (None, True)
    one = train_grade_model(docs, spark.createDataFrame([(1, 2)], "doc_id long, grade int"))
    assert grade_documents(docs, one, wanted=2).first()["selected"]
    assert grade_documents(docs.where("false"), one, wanted=2).count() == 0
