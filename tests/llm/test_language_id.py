import random

import numpy as np

from pitwall.llm.language_id import family_of, identify_languages, letter_profile

# Made-up syllables; each pair within a family shares most of them.
SYLLABLES = {"en": "th wh er ing on sh the", "de": "th ch er ung on sch die", "fr": "é que ai ou la eux le",
             "es": "ó que ci ll la os el", "xx": "zä kq ju vy pw"}


def corpus(n, seed=4):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        yield i, rng.choice((" ", ", ", " 7 ")).join(words), lang


def test_held_out_accuracy_and_odd_rows(spark):
    rows = list(corpus(900))
    odd = [(2000, None, "en"), (2001, "", "de"), (2002, "12 !?\n", "fr"), (2003, "the thing " * 200_000, None),
           (2003, "QUELA", None), (None, "la queci", None)]
    documents = spark.createDataFrame([(*row, 1, 2.0) for row in rows + odd],
                                      "doc_id long, text string, lang string, held_out int, score double")
    results = identify_languages(documents, per_language=120).collect()
    assert len(results) == len(rows) + len(odd) and all(0 <= row["score"] <= 1 for row in results)
    found = {row["doc_id"]: row for row in results}
    assert {found[i]["lang_pred"] for i in (2000, 2001, 2002)} == {"und"}
    assert found[None]["lang_pred"] == "es"
    right = [found[i]["lang_pred"] == lang for i, _, lang in rows if found[i]["held_out"]]
    assert len(right) > 200 and np.mean(right) > 0.97


def test_no_labels_or_one_language(spark):
    documents = spark.createDataFrame([(i, "some text", None) for i in range(9)],
                                      "doc_id long, text string, lang string")
    assert {row["lang_pred"] for row in identify_languages(documents).collect()} == {"und"}
    named = documents.selectExpr("doc_id", "text", "'en' as lang")
    assert {(row["lang_pred"], row["score"]) for row in identify_languages(named).collect()} == {("en", 1.0)}
    assert identify_languages(named.where("false")).count() == 0


def test_profile_of_a_long_text_is_that_of_its_words():
    short, long = letter_profile("Été là".encode()), letter_profile(("Été... là! " * 300_000).encode())
    assert np.abs(short - long).max() < 1e-3
    assert letter_profile(b" 12 ") is None
    assert family_of("en") == family_of("de") != family_of("fr") and family_of("tlh") == "tlh"
