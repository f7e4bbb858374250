"""Texts without a space, of nothing but spaces, and with overlong words go through every operator; all are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pytest

import corpus_pipeline
from gridlens.llm import (bytepair, decontaminate, language_model, pseudonyms, quality, repeats, secrets, simhash, tokenstore,
                          toxicity)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bytepair.RANK_FILE)
SECONDS = 60


@pytest.fixture(scope="module")
def docs(spark):
    letters = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    texts = [letters, " " * 2_000_000, f"{letters[:10_000]}@mail.com", f"{letters[:40_000]} a b", "a few words, as usual"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("operator", [
    repeats.remove_repeats, lambda d: quality.judge_quality(d, d), secrets.redact_secrets,
    lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "int(doc_id % 2) AS toxic")), simhash.near_duplicates, language_model.score_texts,
    lambda d: pseudonyms.pseudonymise(d, b"k"), lambda d: bytepair.token_digests(d, RANKS),
    lambda d: decontaminate.find_benchmark(d, d.selectExpr("doc_id AS item_id", "text").filter("item_id > 2"))],
    ids=["repeats", "quality", "secrets", "toxicity", "simhash", "language model", "pseudonyms", "byte pairs", "benchmark"])
def test_time_grows_with_the_length_only(docs, operator):
    start = time.monotonic()
    assert len(operator(docs).collect()) in (1, 5)
    assert time.monotonic() - start < SECONDS


def test_a_whole_pipeline_run(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2) AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    docs.selectExpr("doc_id AS item_id", "text").filter("item_id = 4").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 4
