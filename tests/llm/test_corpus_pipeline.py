"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer


def test_short_texts_are_not_taken_for_foreign(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeinrst", k=4)) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=200)), "xx") for i in range(20)]
    rows += [(100, "Re.", "xx"), (101, "1234", None), (102, "бвгджзклмн " * 9, None), (103, words[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(20), 100, 103}


def test_documents_without_an_id_stay_unless_they_are_copies(spark):
    rng = random.Random(10)
    first, second, third = (" ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(200)) for _ in range(3))
    rows = [(1, first), (None, first + " more"), (None, second), (None, second), (None, third), (2, "short text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (None, second), (None, third), (2, "short text")], key=str)


def test_a_near_copy_goes_even_if_its_id_is_shared(spark):
    rng = random.Random(11)
    first, second = (" ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(200)) for _ in range(2))
    rows = [(1, first), (2, second), (2, first + " more"), (3, second), (2, second)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect())
    assert len(kept) == 2 and kept[0] == (1, first) and kept[1][1] == second


def test_bad_documents_go_by_their_labels(spark, tmp_path):
    rng = random.Random(12)
    good, bad = (["".join(rng.choices(letters, k=4)) for _ in range(80)] for letters in ("aeinrst", "bcdfgh"))
    rows = [(i, " ".join(rng.choices(bad if i % 3 == 0 else good, k=80)), "clash", 0.5) for i in range(600)] + [(700, None, None, None), (701, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, predicted string, score double")
    spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {700, 701} == {i for i in range(600) if i % 3}


def test_secrets_are_masked_and_other_columns_kept(spark):
    secret = "password = Aa1Bb2Cc3Dd4Ee5"  # made up for this test
    rows = [(1, f"see {secret} here", 7, "b", "s"), (2, None, None, None, None), (3, "", 0, "b", None), (1, f"see {secret} here", 7, "b", "s"), (None, secret, 1, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, base string, spans string")
    found = corpus_pipeline.mask_secrets(spark, docs, "")
    assert found.columns == docs.columns
    masked = (1, "see [secret] here", 17, "b", "s")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([masked, masked, (2, None, None, None, None), (3, "", 0, "b", None), (None, "[secret]", 8, None, "s")], key=str)


def test_packed_pieces_hold_all_tokens(spark):
    rows = [(1, "some words " * 3000), (2, None), (3, ""), (4, "short"), (4, "short")]
    packed = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    expected[4] *= 2
    assert {r[0]: r[1] for r in packed.groupBy("doc_id").agg(F.sum("length")).collect()} == expected
