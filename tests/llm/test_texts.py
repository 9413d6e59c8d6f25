"""The text operators against plain versions, on made-up texts with odd rows."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute
from tiffin.llm import bytebpe, contamination, minhash, substrings, tokenfiles

ODD = ["", None, " \n ", "One", "one", "x" * 49, "x" * 60, "x" * 200, "ab" * 100, "ba" * 70 + "q", "a\tb  c \n\n d", "é à É la, . !! a.b,c it's I'LL", "ΑΣ. ΣΑ Σ", " a 　b c", "日本 語 12 ½"]


@pytest.fixture(scope="module")
def texts():
    """Copies of few texts with random changes, exact copies and odd rows; invented for these tests."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(900)] + ["été", "ñandú"]
    made = []
    for group in range(25):
        base = list(rng.choice(words, int(rng.integers(1, 90))))
        for _ in range(60 if group == 0 else int(rng.integers(1, 6))):
            copy = list(base)
            for _ in range(int(rng.integers(0, len(base) // 12 + 1))):
                copy[int(rng.integers(len(copy)))] = str(rng.choice(words))
            made.append(" ".join(copy))
    return list(enumerate([*made, *ODD], start=-3))


def frame(spark, rows, names="doc_id long, text string"):
    return spark.createDataFrame(rows, names).repartition(5)


def test_near_duplicates_match_all_pairs(spark, texts):
    for chosen in ({}, {"width": 2}):
        found = minhash.near_duplicates(frame(spark, texts), **chosen).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == brute.near_duplicates(texts, **chosen)


def test_pipeline_keeps_documents_that_share_pairs_but_few_longer_runs(spark):
    words = [f"w{i}" for i in range(60)]
    changed = [f"x{i}" if i % 20 == 7 else word for i, word in enumerate(words)]  # 53 of 65 pairs are shared, but 41 of 71 runs of five
    docs = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words))]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, frame(spark, docs), "").collect()) == [1, 2]


def test_repeats_match_all_strings(spark, texts):
    found = substrings.remove_repeats(frame(spark, texts)).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == brute.repeats(texts)


def test_contamination_matches_every_window(spark, texts):
    items = [(1, texts[3][1]), (2, "the THE of"), (3, "é à"), (4, ""), (5, None), (6, texts[70][1]), (7, texts[3][1])]
    found = contamination.find_contamination(frame(spark, texts), frame(spark, items, "item_id long, text string")).collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in found} == brute.contamination(texts, items)


def test_contamination_finds_capital_sigma_whatever_follows(spark):
    docs, items = [(1, "ΧΣ.Υ")], [(7, "ΧΣ. Υ")]
    found = contamination.find_contamination(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, ["7"])]


def test_no_benchmark_no_contamination(spark, texts):
    found = contamination.find_contamination(frame(spark, texts), spark.createDataFrame([], "item_id long, text string"))
    assert found.where("n_hit > 0 or size(items) > 0").count() == 0 and found.count() == len(texts)


def test_byte_tokens_are_the_librarys_and_decode_to_the_text(spark, texts):
    ranks = bytebpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = bytebpe._encoding(ranks, bytebpe.SPLIT_PATTERN)
    found = {r.doc_id: r for r in bytebpe.decode(bytebpe.encode(frame(spark, texts), ranks), ranks).collect()}
    for doc, text in texts:
        assert np.frombuffer(found[doc].token_ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(found[doc].decoded) == (text or "").encode()
    assert {r.doc_id: r for r in bytebpe.encode(frame(spark, texts), ranks, decoded=True).collect()} == found


# Invented addresses and numbers.
PERSONAL = [(1, "é ann@example.org, +1 202 555 0100 or 10.0.0.1"), (2, None), (3, ""), (4, "nothing here"), (5, "bob@example.org")]


def test_pipeline_masks_personal_data(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.personal, "train", lambda docs: None)
    docs = frame(spark, [(doc, "en", text, -1) for doc, text in PERSONAL], "doc_id long, lang string, text string, n_chars long")
    found = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert found.columns == docs.columns
    expected = ["é [EMAIL], [PHONE] or [IP]", None, "", "nothing here", "[EMAIL]"]
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [(i, "en", t, None if t is None else len(t)) for i, t in enumerate(expected, 1)]


@pytest.mark.parametrize("stage", [corpus_pipeline.mask_personal_data, corpus_pipeline.to_tokens])
def test_pipeline_tasks_take_one_python_process(spark, stage, capsys):
    stage(spark, frame(spark, PERSONAL), "").explain()
    last_stage = capsys.readouterr().out.split("Exchange")[0]
    assert len(re.findall(r"MapInArrow|FlatMapGroupsInArrow|ArrowEvalPython", last_stage)) == 1


def test_token_files_hold_all_documents_in_order(spark, texts, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    encode = tokenfiles._tokenizer(definition).encode
    for name, docs in (("shuffled", frame(spark, texts)), ("ordered", spark.createDataFrame(texts, "doc_id long, text string"))):
        index = tokenfiles.write_token_files(docs, definition, f"{scratch_dir}/{name}", end_id=1, fold_case=True)
        start, expected = 0, []
        for doc, text in texts:
            ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
            expected.append((doc, start, len(ids), zlib.crc32(ids)))
            start += len(ids)
        assert sorted(map(tuple, tokenfiles.read_token_files(index).collect())) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, spans string, score string, hit string")
    ranks = bytebpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert minhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert bytebpe.round_trip_digests(none, ranks).count() == 0
