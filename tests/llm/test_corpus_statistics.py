"""Languages, phrases and draws: plain versions and held-out accuracy on made-up texts with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm import brute
from tiffin.llm import collocations, languages, resampling

ODD = [None, "", " \t\n", "...", "a", "A a\ta A,a a.a", "New York, new  york!\x0bnew\x0dyork", "¿Qué? 日本 語", "z" * 70_000, "of the " * 60_000]
# Invented words, a few frequent ones for each language.
WORDS = {"en": "the of and that with for this which have from".split(), "de": "der die und nicht mit für dass wird auch über".split(), "el": "και του στην από για που είναι δεν θα ένα".split()}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    made = []
    for lang, frequent in WORDS.items():
        words = np.array([*frequent, *["".join(rng.choice(list("aeioubdgklmn"), 6)) for _ in range(40)]])
        odds = np.array([4.0] * len(frequent) + [0.7] * 40)
        for _ in range(80):
            chosen = rng.choice(words, int(rng.integers(3, 70)), p=odds / odds.sum())
            made.append((lang, " ".join(w + ("." if rng.random() < 0.1 else "") for w in chosen)))
    made += [(None, text) for text in ODD] + [made[0]] * 30
    return [(i, lang, text) for i, (lang, text) in enumerate(made, start=-5)]


def frame(spark, rows, names="doc_id long, lang string, text string"):
    return spark.createDataFrame(rows, names).repartition(6)


@pytest.mark.parametrize("shards", [3, collocations.SHARDS])
def test_collocations_match_a_full_count(spark, texts, shards):
    for least, top in ((5, 1000), (30, 7)):
        found = collocations.collocations(frame(spark, texts), least, top, shards=shards).collect()
        assert sorted(map(tuple, found)) == brute.collocations([row[1:] for row in texts], least, top)


def test_phrases_found_all_over_the_input_are_written_out_once(spark, monkeypatch):
    written, write = {}, collocations.materialize
    monkeypatch.setattr(collocations, "materialize", lambda df, purpose: written.setdefault(purpose, write(df, purpose)))
    docs = spark.createDataFrame([("en", f"one two three four, {i}") for i in range(60)], "lang string, text string").repartition(20)
    assert {r.phrase: r.times for r in collocations.phrase_counts(docs, 50).collect()}["one two three four"] == 60
    assert 10 <= written["phrases"].where("words > 0").count() < 20  # ten frequent phrases, each of them in all twenty parts


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 7 * 10**12, 9 * 10**12 + 1, 8 * 10**12 + 3, 10**15 + 7
    rows = [("x", "", 0, n), ("x", "a", 1, l), ("x", "b", 1, r), ("x", "a b", 2, a)]
    cut = collocations._cuts(spark.createDataFrame(rows, "lang string, phrase string, words int, times long")).first()
    assert cut.score == 1000 * a * n // (l * r)


def test_draw_matches_a_full_sort(spark, texts):
    docs = [(i, text) for i, _, text in texts]
    for target in ([texts[90][2], texts[91][2], None], []):
        for percent in (0, 5, 100):
            found = resampling.resample(frame(spark, docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string"), percent, seed=42)
            assert {r[0]: tuple(r[1:]) for r in found.collect()} == brute.resample(docs, target, percent, 42)


def test_draw_takes_as_many_repeated_rows_as_wanted(spark):
    docs = spark.createDataFrame([(1, "word " * 30)] * 40 + [(None, "word " * 30)] * 3, "doc_id long, text string")
    drawn = resampling.resample(docs, docs.limit(0), 10, seed=1)
    assert sorted(r["rank"] for r in drawn.where("rank is not null").collect()) == [1, 2, 3, 4] and drawn.count() == 43


def test_languages_of_unseen_texts(spark, texts):
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in languages.identify(docs, languages.train(docs.where("doc_id % 4 != 0"))).collect()}
    assert len(found) == len(texts)
    right = [found[i].lang_pred == lang for i, lang, _ in texts if lang and i % 4 == 0]
    assert np.mean(right) > 0.97
    for i, lang, text in texts:
        assert 0 <= found[i].score <= 1
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), text


def test_filters_return_every_language_that_holds_a_sequence():
    rng = np.random.default_rng(2)
    codes, owners = rng.integers(0, 1 << 32, 3000).astype(np.uint32), rng.integers(0, 70, 3000)
    filters = languages.LanguageFilters.build([f"l{i}" for i in range(70)], codes, owners)
    first, second = filters._slots(codes, len(filters.table))
    assert (filters.table[first] & filters.table[second])[np.arange(3000), owners >> 3].astype(int).__rshift__(owners & 7).__and__(1).all()
    unknown = filters.contained(rng.integers(0, 1 << 32, 100_000).astype(np.uint32), np.array([0, 100_000]))
    assert unknown.max() < 100  # accepted by chance, and taken off again


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string, score string, lang_pred string, rank string, id string, k int")
    assert collocations.collocations(none, 2, 10).count() == 0
    assert resampling.resample(none, none, 5, 1).count() == 0
    assert languages.identify(none, languages.train(none)).count() == 0
    one = spark.createDataFrame([(1, None, "some text", "x", "y", "z", "i", 3)], none.schema)
    assert languages.identify(one, languages.train(one)).select("lang_pred", "score").first() == ("und", 0.0)
    assert resampling.resample(one, none, 100, 1).columns == ["doc_id", "n_features", "weight", "score", "rank"]
