"""Language, quality and conversations on made-up texts."""

import random

import pytest

from churnlake.llm import language, quality, threads

SYLLABLES = {"xa": ["ka", "to", "mi", "ru", "se"], "xb": ["gr", "sht", "ol", "ven", "urk"]}


def text(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang), lang) for i in range(300) for lang in [("xa", "xb")[i % 2]]]
    rows = [(i, t.upper() + " $$$ ###" if i % 5 == 0 else t, lang) for i, t, lang in rows]  # every fifth: low quality
    rows += [(900, None, "xa"), (901, "12 34 !", "xb"), (902, "", None), (None, "katomi", "xa"), (903, "语言 文字 模型 " * 30, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages(docs):
    rows = docs.select("*", language.language(docs, language.train(docs)).alias("f")).select("doc_id", "lang", "f.*").collect()
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 300]
    assert all(r.lang == r.lang_pred and r.accepted and 0.5 < r.score <= 1 for r in known)
    rest = {r.doc_id: r for r in rows if r not in known}
    assert all(rest[i].lang_pred == "und" and not rest[i].accepted for i in (900, 901, 902))
    assert rest[None].lang_pred == "xa" and not rest[903].accepted


def test_next_letters_add_up_to_one():
    models = language.fit({"xa": ["kato mika tomi", "ka"], "xb": ["olven"]})
    import numpy as np
    for context in ("kat", "zzz"):
        code = np.array([[ord(c) for c in context] + [x] for x in range(1 << 16)], np.uint64)
        key = code[:, 3] | code[:, 2] << np.uint64(16) | code[:, 1] << np.uint64(32) | code[:, 0] << np.uint64(48)
        assert np.allclose(np.exp(models._log(key, 4).astype(float)).sum(0), 1, atol=1e-3)


def test_quality(docs, spark):
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)] + [(0, 0), (1, None)], "doc_id long, quality int")
    model = quality.train(docs, labels, folds=3, held_out_fold=1)
    rows = docs.select("doc_id", quality.quality(docs, model).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 > 0) for r in rows if r.doc_id is not None and r.doc_id < 300)
    assert all(0 <= r.score <= 1 for r in rows)
    none = quality.train(docs, labels.limit(0))
    assert docs.select(quality.quality(docs, none).alias("s")).distinct().first().s == 0.5


def test_empty_documents(docs):
    none = docs.limit(0)
    assert none.select(language.language(none, language.train(none))["lang_pred"]).count() == 0
    assert docs.select(language.language(docs, language.train(none))["lang_pred"].alias("l")).distinct().first().l == "und"


def test_conversations(spark):
    # A made-up mail thread with two answers, quotes of quotes, odd spacing and rows without links.
    rows = [(1, "Shall we meet?"), (2, "> Shall we  meet?\nYes, at noon."), (3, "> > Shall we meet?\n> Yes, at noon.\n\nFine."),
            (4, ">shall we meet\nNo."), (5, "> never said\nWhat?"), (6, None), (7, ""), (8, "Shall we meet?"), (None, "> Fine."),
            (9, "> > Yes, at noon.\n> Fine.\nSee you.")]
    got = {r.message_id: r for r in threads.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.position, r.answers) for i, r in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None),
        8: (8, 0, None), 9: (1, 3, 3)}
    assert got[3].text == "Fine." and got[6].text is None


def test_trimmed_and_deeper_quotes_link(spark):
    # Made-up mails: one paragraph, one sentence and one line quoted, and an answer to a mail that is missing.
    rows = [(1, "Thanks. The red boat leaves at nine.\nBring a coat.\n\nLunch is on board."), (2, "Thanks. The hall is closed today."),
            (3, "> Lunch is on board.\nFor me too?"), (4, "> Thanks. The hall is closed today.\n\nA pity."),
            (5, "> Thanks.\n> The hall\n> is closed today.\nSince when?"), (6, "> Bring a coat.\nWhy?"),
            (8, "> > > For me too?\n> > a lost mail\n> another lost mail\nI see.")]
    got = {r.message_id: r.answers for r in threads.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 2, 5: 2, 6: 1, 8: 3}


def test_texts_without_letters_have_no_language():
    models = language.fit({"en": ["the cat and the dog"] * 8, "zh": ["\u4e00\u4e8c\u4e09\u56db"] * 8})
    found = models.choose(["\U0001F389", "\U0001F389\U0001F600 12", "", None, "the dog", "\U00020000\U00020001"])
    assert found["lang_pred"].tolist()[:5] == ["und"] * 4 + ["en"] and found["lang_pred"][5] != "und"
    assert not found["accepted"][:4].any() and (found["score"][:4] == 0).all()
