"""Phrase counts against a search by hand, and languages of made-up texts."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from fsledger.llm import language


def slow_phrases(text: bytes, sample: bytes) -> int:
    """The longest phrase that the sample holds, again and again."""
    at = count = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases():
    random = np.random.default_rng(4)
    for letters in (2, 5, 20):
        sample = bytes(random.integers(97, 97 + letters, 600, dtype=np.uint8))
        table = language.PhraseTable.of(sample)
        texts = [b"", b"a", b"\xff\xff", *(bytes(random.integers(97, 98 + letters, n, dtype=np.uint8)) for n in (1, 7, 200, language.BLOCK))]
        found = language.count_phrases(texts, [table])[:, 0]
        assert found.tolist() == [slow_phrases(t, sample) for t in texts]


def test_long_text_is_read_in_blocks():
    sample = b"abcab" * 20
    text = b"abcabccab" * 400
    blocks = [text[i : i + language.BLOCK] for i in range(0, len(text), language.BLOCK)]
    assert language.count_phrases([text], [language.PhraseTable.of(sample)])[0, 0] == sum(slow_phrases(b, sample) for b in blocks)


def test_languages(spark):
    """Two invented languages with syllables of their own; held-out texts, and texts without a letter."""
    random = np.random.default_rng(8)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["eng", "ost", "irn", "ü"]}
    text = lambda lang, n: " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(n))
    known = [(text(lang, 80), lang) for lang in syllables for _ in range(30)] + [(None, "aa"), ("no language", None), ("", "bb")]
    model = language.learn(spark.createDataFrame(known, "text string, lang string"))
    odd = [(None, None), ("", None), ("12 + 3 = 15 !", None)]
    new = [(text(lang, n), lang) for lang in syllables for n in (2, 50, 3000)]
    got = language.identified(spark.createDataFrame(new + odd, "text string, lang string"), model).collect()
    assert [r.language.lang for r in got] == [lang or "und" for _, lang in new + odd]
    assert all(0 < r.language.score <= 1 for r in got[: len(new)]) and all(r.language.score == 0 and r.language.ratio is None for r in got[len(new) :])
    assert language.identified(spark.createDataFrame(new, "text string, lang string"), model).where("language.lang = 'aa'").count() == 3


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = language.learn(empty)
    assert language.identified(spark.createDataFrame([("text",)], "text string"), model).first().language.lang == "und"
    assert language.identified(empty, model).count() == 0


def test_texts_in_no_learned_language(spark):
    """Three invented languages with letters in common; one is left out of learning, and one text mixes the others."""
    random = np.random.default_rng(9)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["kol", "ami", "tun", "elo"], "cc": ["lak", "oti", "mun", "eka", "ilt"]}
    text = lambda lang, n: " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(n))
    rows = [(f"{lang}{i}", text(lang, 80), lang, "web") for lang in ("aa", "bb") for i in range(40)]
    new = [(f"new {lang}{n}", text(lang, n), None, "web") for lang in syllables for n in (1, 20, 300)]
    mixed = [("mixed", ". ".join(text(lang, 25) for lang in ("aa", "bb") * 4), None, "web")]
    frame = spark.createDataFrame(rows + new + mixed, "doc_id string, text string, lang string, source string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, frame, "").collect()}
    assert {"new cc20", "new cc300"}.isdisjoint(got)
    assert {r[0] for r in rows + mixed} | {f"new {lang}{n}" for lang in ("aa", "bb") for n in (1, 20, 300)} <= set(got)
    assert all(got[f"new {lang}{n}"] == lang for lang in ("aa", "bb") for n in (20, 300))


def test_language_with_one_text():
    random = np.random.default_rng(10)
    text = lambda letters: " ".join("".join(random.choice(list(letters), 2)) for _ in range(900)).encode()
    model = language.LanguageModel.fit({"aa": [text("abcd")], "bb": [text("efgh"), text("efgh")]}, 30_000)
    ratios, known = model.compared([text("abcd"), text("ijkl")])
    assert ratios[0].argmin() == 0 and known[0] > 0.9 and known[1] < 0.1


def test_language_of_long_texts_only(spark):
    random = np.random.default_rng(13)
    text = lambda letters, n: " ".join("".join(random.choice(list(letters), 4)) for _ in range(n))
    known = [(text("abcd", 1000), "aa"), (text("abcd", 1000), "aa"), (text("efgh", 9000), "bb"), (text("efgh", 9000), "bb")]
    model = language.learn(spark.createDataFrame(known, "text string, lang string"), sample_bytes=2000)
    assert set(model.tables) == {"aa", "bb"}
    assert language.identified(spark.createDataFrame([(text("efgh", 50),)], "text string"), model).first().language.lang == "bb"
