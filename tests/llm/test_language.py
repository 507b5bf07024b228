import random

from obsroll.llm.language import fit, identify


def text(words, rng, n):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


def test_held_out_texts_and_odd_ones(spark, docs):
    rng = random.Random(5)
    words = {
        "en": "the and with this that from have which their there about would people time house".split(),
        "de": "der die und nicht mit eine für über schön straße haben werden können zwischen zeit".split(),
        "fr": "le la les des avec pour être dans où déjà très nous vous français temps maison".split(),
    }
    learn = None
    for i, (lang, own) in enumerate(words.items()):
        part = docs([text(own, rng, rng.randint(5, 80)) for _ in range(60)], lang=lang, first=1000 * i)
        learn = part if learn is None else learn.union(part)
    learn = learn.union(docs([None, "", "no language here"], lang=None, first=9000))
    model = fit(learn)
    assert set(model.languages) == set(words)
    for lang, own in words.items():
        rows = identify(docs([text(own, rng, rng.randint(6, 60)) for _ in range(40)]).selectExpr("*", "0 AS lang_score"), model).collect()
        assert len(rows) == 40 and not any(r.lang_rejected for r in rows)
        assert sum(r.lang_pred == lang for r in rows) >= 39
    odd = identify(docs([None, "", "12 :-) 34", "漢字 日本語 テキスト", "the " * 100_000]), model).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.lang_score, r.lang_rejected) for r in odd[:3]] == [("und", 0.0, True)] * 3
    assert odd[3].lang_rejected and odd[4].lang_pred == "en"
    assert all(0 <= r.lang_score <= 1 for r in odd)


def test_unknown_languages_go_and_short_texts_stay(docs):
    rng = random.Random(6)
    words = {
        "en": "the and with this that from have which their there about would people time house water should between".split(),
        "de": "der die und nicht mit eine für über schön straße haben werden können zwischen zeit wasser sollte durch".split(),
    }
    # One-word texts that are like no other text of their language.
    learn = docs(["Why", "Fjord", "Quiz", "Lynx", "Mbps", "Gym", "Zip", "Jukebox", "Kiwi", "Puck"], lang="en", first=9000)
    for i, (lang, own) in enumerate(words.items()):
        learn = learn.union(docs([text(own, rng, rng.randint(3, 80)) for _ in range(150)], lang=lang, first=1000 * i))
    model = fit(learn)
    unknown = [
        "La biblioteca comunale riapre lunedì dopo i lavori di ristrutturazione, e gli abitanti potranno leggere i giornali.",
        "Biblioteka miejska zostanie ponownie otwarta w poniedziałek po zakończeniu remontu, a mieszkańcy będą mogli czytać.",
        "Kaupunginkirjasto avataan uudelleen maanantaina remontin jälkeen, ja asukkaat voivat lukea sanomalehtiä.",
        "c2Vjb25kIGxpbmUgb2YgYSBmaWxlIHRoYXQgbm9ib2R5IGNhbiByZWFkIHdpdGhvdXQgZGVjb2RpbmcgaXQ=",  # made up for this test
    ]
    assert all(r.lang_rejected for r in identify(docs(unknown), model).collect())
    for lang, own in words.items():
        found = identify(docs([text(own, rng, n) for n in (2, 3, 4, 6, 20, 60) for _ in range(10)]), model).collect()
        assert {(r.lang_pred, r.lang_rejected) for r in found} == {(lang, False)}


def test_copies_do_not_push_out_languages(docs):
    rng = random.Random(7)
    copied = docs([text("the and with this that from".split(), rng, 9) for _ in range(20)] * 100, lang="en")
    learn = copied.union(docs([text("der die und nicht mit eine".split(), rng, 9) for _ in range(30)], lang="de", first=5000))
    model = fit(learn, sample_rows=40)
    assert set(model.languages) == {"de", "en"}
    assert model.languages.count("en") == model.languages.count("de") == 4


def test_nothing_to_learn_from(docs):
    model = fit(docs([None], lang=None))
    assert [r.lang_pred for r in identify(docs(["some text"]), model).collect()] == ["und"]
    assert identify(docs([]), model).count() == 0
