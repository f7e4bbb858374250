"""Corpus operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from gridlens.llm import (bytepair, decontaminate, language_model, pseudonyms, quality, repeats, secrets, simhash, tokenstore,
                          toxicity)
from gridlens.llm.exchange import chunked

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bytepair.RANK_FILE)
WORDS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], tokenstore.TOKENIZER_FILE)


def made_up_texts() -> dict[int, str | None]:
    """Random texts with shared passages, exact and near copies, and unusual content, all made up for the tests."""
    rnd = random.Random(3)
    word = lambda: rnd.choice(["a", "bo", "Cé", "dot.", "e,", "fü", "go", "HI", "jkl", "m#n"])
    line = lambda n: " ".join(word() for _ in range(n))
    shared = line(60)
    texts: dict[int, str | None] = {k: line(rnd.randint(1, 80)) for k in range(40)}
    texts |= {k: f"{line(7)} {shared}\n{line(9)}" for k in range(40, 50)} | {k: texts[k - 50] for k in range(50, 55)}
    texts |= {60: None, 61: "", 62: " \t\n", 63: "x" * 30_000, 64: "la " * 9000, 65: "one\ntwo\none\n\none", 66: "a b \x1c c d"}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves."""
    rows = [(k, t, 1, "x", 0.5) for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk int, fingerprint string, score double").repartition(3)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) == len(TEXTS)
    return found


def test_repeated_passages_are_removed(docs):
    seen, want = set(), {}
    for k, text in sorted(TEXTS.items()):
        own = words(text)
        gone = [False] * len(own)
        for at in range(len(own) - 19):
            window = tuple(own[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        want[k] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    got = by_id(repeats.remove_repeats(docs))
    assert {k: (r.n_words, r.n_removed, r.text) for k, r in got.items()} == want
    assert all(sum(s.end - s.start for s in r.repeats) == r.n_removed for r in got.values())


def test_quality_counts_and_verdicts(docs, spark):
    trusted = spark.createDataFrame([(k,) for k in range(20)], "doc_id long")
    for k, r in by_id(quality.judge_quality(docs, trusted)).items():
        text, own = TEXTS[k] or "", words(TEXTS[k])
        lines = [x for x in text.split("\n") if WORD.search(x)]
        grams = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        covered = {j for i in range(len(own) - 4) if grams[tuple(own[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own))
        assert r.kept == (not r.base_failed and r.score >= r.threshold)


def test_near_duplicate_groups(docs):
    prints = {}
    for k, text in TEXTS.items():
        own = words(lowered(text))
        parts = [" ".join(own[i:i + 3]) for i in range(len(own) - 2)] or ([" ".join(own)] if own else [])
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(simhash.near_duplicates(docs))
    assert {k: (r.fingerprint % 2 ** 64, r.component_id) for k, r in got.items()} == {k: (prints[k], group[k]) for k in prints}


def test_large_groups_of_close_fingerprints_link_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rnd = random.Random(1)
    prints = list({0x123456789ABCDEF ^ sum(1 << b for b in rnd.sample(range(63), rnd.randint(0, 6))) for _ in range(600)})
    table = spark.createDataFrame(list(enumerate(prints)), "first_id long, fingerprint long")
    label = np.arange(len(prints))
    for a in range(len(prints)):
        near = np.array([b for b in range(len(prints)) if (prints[a] ^ prints[b]).bit_count() <= 3])
        label = simhash.join_labels(label, near, np.full(len(near), a))
    got = {r.id: r.component_id for r in simhash.components(simhash.links(table, 3)).collect()}
    assert [got.get(k, k) for k in range(len(prints))] == label.tolist()


def test_leaks_are_dropped_whatever_their_ids(spark, tmp_path):
    item = "how many apples does the farmer sell at the market on a quiet day"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} then"), (None, "clean"), (7, item), (7, "also clean"), (8, None), (9, "")]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    same, other, third = "one text that several rows share word for word", "a unique clean text about ships and rivers", "yet another one, on bees and their honey"
    rows = [(7, same), (7, same), (3, same), (None, same), (None, other), (5, third), (5, third)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(3, same), (5, third), (None, other)]


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_thresholds_fulfil_the_pigeonhole_sum(distance):
    costs = np.random.default_rng(distance).random((4, distance + 2)).cumsum(axis=1)
    assert sum(t + 1 for t in simhash.allocate(costs, distance)) == distance + 1


def test_language_model_counts(docs, monkeypatch):
    monkeypatch.setattr(language_model, "chunked", lambda d: chunked(d, 20_000))  # so that triples of several chunks are added up
    own = {k: [*words(lowered(t)), None] for k, t in TEXTS.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in own}
    grams = [Counter(g for k, ws in own.items() if not held_out[k] for g in zip(*(ws[i:] for i in range(n)))) for n in (1, 2, 3)]
    total, distinct = sum(grams[0].values()), len(grams[0])
    back = language_model.BACKOFF

    def chance(*gram):
        if len(gram) == 1:
            return (grams[0][gram] + 0.1) / (total + 0.1 * (distinct + 1))
        return (grams[len(gram) - 1][gram] + back * chance(*gram[1:])) / (grams[len(gram) - 2][gram[:-1]] + back)

    for k, r in by_id(language_model.score_texts(docs)).items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[k], len(own[k]), sum(grams[0][w,] > 0 for w in own[k]), total)
        assert r.base_score == pytest.approx(sum(math.log10(chance(w)) for w in own[k]))
        assert r.score == pytest.approx(sum(math.log10(chance(*own[k][max(i - 2, 0):i + 1])) for i in range(len(own[k]))))


def test_byte_pairs_round_trip(docs, monkeypatch):
    monkeypatch.setattr(bytepair, "PIECE_CHARS", 50)
    encoder = bytepair.encoding(open(RANKS, "rb").read())
    assert isinstance(encoder, tiktoken.Encoding)
    for text in [*TEXTS.values(), "It's  a\n\n test,\t  'll 12345   \n x"]:
        assert [i for p in bytepair.pieces(text or "", 50) for i in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text or "")
    for k, r in by_id(bytepair.token_digests(docs, RANKS)).items():
        ids = encoder.encode_ordinary(TEXTS[k] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[k] or "").encode()).hexdigest()


def test_token_files_hold_every_document_in_order(docs, spark, tmp_path):
    path, tokenizer, start = str(tmp_path / "tokens"), Tokenizer.from_file(WORDS_FILE), 0
    tokenstore.write_tokens(docs, path, WORDS_FILE)
    got = by_id(tokenstore.token_offsets(spark, path))
    for k, text in sorted(TEXTS.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, tokenstore.END_ID]
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokenstore.read_tokens(spark, path).filter("doc_id = 5").count() == 1


def test_words_of_any_form_have_the_tokenizers_ids():
    memory = tokenstore.WordIds(open(WORDS_FILE, encoding="utf-8").read())
    text = "It's 5.3, o'clock. don't ÉCOLE. ΣΑΣ. ... a.. b.,c. x². İstanbul ½. “q”. ét. ́a ﬁn <|endoftext|>. ab'll. <|ENDOFTEXT|> A<|EndOfText|>b <|StartOfText|> X<|endoftext|>Y"
    rnd = random.Random(4)
    odd = ["".join(rnd.choices("aZ'stdé½²ªµßİıſÅ\u0301\u00ad&.,1٣中\x85\x1c\x7f\u200b  \n😀ΣςK-", k=12)) for _ in range(3000)]
    for texts in ([text], odd, [text, "", *odd]):  # the last time, all words are known
        for got, source in zip(memory.encode([t.encode() for t in texts]), texts, strict=True):
            assert np.frombuffer(got, np.uint32).tolist() == memory.tokenizer.encode(source, add_special_tokens=False).ids


def test_secrets_are_found_and_redacted(spark):
    """All credentials here are made up for the test."""
    rnd = random.Random(2)
    key = "".join(rnd.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    plain = "ordinary words of a text that goes on and on without anything to hide in it at all " * 2
    texts = ['é Token = "0123456789abcdef0123"; secret: short', "AKIA" + "Z9" * 8, None, "", "deadbeef", *[f"{plain}{key[k:] + key[:k]} end" for k in range(30)],
             *[f"{plain}averylongwordwithoutanyspacesinsideofit end" for _ in range(5)]]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    spans = {r.doc_id: r.s for r in secrets.find_secrets(docs).select("doc_id", secrets.span_text("spans").alias("s")).collect()}
    assert [spans[k] for k in range(5)] == ["assign:2:31,hex:11:31", "access:0:20", "", "", ""]
    assert sum("random" in spans[k] for k in range(5, 35)) >= 25
    assert all(spans[k] == "" for k in range(35, 40))
    redacted = secrets.redact_secrets(docs)
    assert redacted.columns == docs.columns
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert texts[0] == 'é <secret>"; secret: short' and texts[1] == "<secret>" and texts[2] is None and texts[3] == ""


@pytest.mark.parametrize("n_keys", [1, 5])
def test_a_few_random_tokens_are_found(spark, n_keys):
    """The keys are made up for the test."""
    rnd = random.Random(4)
    keys = ["".join(rnd.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=44)) for _ in range(n_keys)]
    texts = [*keys, "averylongwordwithoutanyspacesinsideofititself"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.spans} == set(range(n_keys))


def test_few_words_pass_for_random(spark):
    """Runs of joined words stand in for tokens that are not secret."""
    rnd = random.Random(6)
    word = lambda: rnd.choice("river stone morning window garden people little yellow market number winter letter summer bridge travel".split())
    texts = ["".join(word() for _ in range(rnd.randint(4, 12))) for _ in range(2000)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.filter("size(spans) > 0").count() <= 20


def test_pseudonyms_keep_format_and_links(spark):
    """All personal data here is made up for the test."""
    text = ("+1 (389) 555-5010, joe.a5@mail.com, 2024-02-29, 97.51.17.173, 4111 1111 1111 1111, DE89370400440532013000, "
            "123-45-6789, 31.12.1999; not valid: 4111111111111112, 2024-13-40, 1.2.3, 999.1.1.1")
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id long, text string")
    replaced = pseudonyms.pseudonymise(docs, b"key")
    got = {r.doc_id: r for r in replaced.collect()}
    assert got[1].text == got[2].text != text and got[3].text is None and got[4].text == ""
    assert re.sub(r"\d", "0", got[1].text)[:18] == "+0 (000) 000-0000,"
    assert all(got[1][f"n_{kind}"] == n for kind, n in dict(email=1, iban=1, address=1, date=2, social=1, card=1, phone=1).items())
    assert got[1].text.endswith(text[text.index("; not valid"):])
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymise(replaced, b"key", back=True).collect()}[1] == text
    assert sorted(pseudonyms.permute(v, 1000, b"k", "t") for v in range(1000)) == list(range(1000))


@pytest.mark.parametrize("text, kind, clear", [
    ("4111 1111 1111 1111 12/27", "card", " 12/27"), ("4111 1111 1111 1111 123", "card", " 123"), ("2024 4111 1111 1111 1111", "card", "2024 "),
    ("GB29NWBK60161331926819", "iban", "GB"), ("NL91 ABNA 0417 1643 00", "iban", "NL"), ("IT60X0542811101000000123456", "iban", "IT"),
    ("2024-02-29T10:00", "date", "T10:00"), ("12/31/1999", "date", "/"), ("31/12/1999", "date", "/")])
def test_personal_data_in_other_forms(text, kind, clear):
    """The numbers are well-known examples, not real accounts."""
    for key in (bytes([k]) for k in range(60)):
        new, found = pseudonyms.pseudonymised(f"see {text}, please", key)
        assert found == {kind: 1} and text not in new and clear in new and len(new) == len(text) + 12
        assert pseudonyms.pseudonymised(new, key, back=True)[0] == f"see {text}, please"


def test_toxicity_of_unseen_spellings(spark):
    """Texts and labels are made up for the test."""
    rnd = random.Random(4)
    plain = lambda: " ".join(rnd.choices("the house stands near a river and people walk there every day with their dogs".split(), k=40))
    rows = [(k, f"{plain()} stinkybrat {plain()}" if k % 4 == 0 else plain()) for k in range(200)]
    unseen = [(1000, f"{plain()} stinkybrats {plain()}"), (1001, plain()), (1002, None), (1003, "")]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows + unseen], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels)
    got = {r.doc_id: r.toxicity for r in scored.collect()}
    assert scored.columns == docs.columns and len(got) == 204
    assert got[1000] > 0.5 > 0.3 > got[1001] and 0 <= got[1002] == got[1003] < 0.5
    assert all((got[k] >= 0.3) == (k % 4 == 0) for k, _ in rows)
    weight, _ = toxicity.train(pa.array(["a"]), np.array([0.0]))
    assert not weight.any()


def test_benchmark_items_with_new_values_are_found(spark):
    item = "A man says the train from Boston leaves at 12 pm and travels 300 km to reach Denver after Boston stops."
    texts = [f"More text. {item}", item.replace("Boston", "Paris").replace("12", "17").replace("300 km", "450 miles"),
             item.replace("from Boston", "from Paris"), "wholly other words are written here so nothing matches at all", None, ""]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate([*texts, texts[0]])], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(9, item), (9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = decontaminate.find_benchmark(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.values_changed) for r in found.collect()) == [(0, 9, False), (1, 9, True), (6, 9, False)]
    assert "Python" not in found._jdf.queryExecution().toString()
    assert decontaminate.find_benchmark(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_in_other_letter_case_are_found(spark):
    item = "Anna Berg and Carl Dahl drive from Boston to Denver in 12 hours and meet Eva Falk at Union Station near Platte River."
    texts = [item, item.upper(), item.lower(), item.title(), item.upper().replace("12", "17"), item.lower().replace("boston", "paris").replace("eva", "ida")]
    docs = spark.createDataFrame([(k, f"Some words before. {t}") for k, t in enumerate(texts)], "doc_id long, text string")
    found = decontaminate.find_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.values_changed) for r in found.collect()) == [(0, False), (1, False), (2, False), (3, False), (4, True)]


def test_a_value_changed_in_one_of_its_places_leaves_the_other_windows(spark):
    item = ("A baker sells 12 rolls in the morning and puts the others on a shelf near the door, then a friend comes by and asks how many "
            "of the 12 rolls are left when half of them have been eaten by the hungry children from the school across the street")
    texts = [item, item.replace("of the 12", "of the 15"), item.replace("12", "15"), item.replace("12", "15", 1).replace("half", "most").replace("school", "house")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    n = len(item.split()) - 4
    assert sorted((r.doc_id, r.n_matched, r.values_changed) for r in found.collect()) == [(0, n, False), (1, n - 5, True), (2, n, True)]


@pytest.mark.parametrize("operator", [
    repeats.remove_repeats, simhash.near_duplicates, language_model.score_texts, secrets.find_secrets, secrets.redact_secrets,
    lambda d: pseudonyms.pseudonymise(d, b"k"), lambda d: bytepair.token_digests(d, RANKS),
    lambda d: quality.judge_quality(d, d), lambda d: toxicity.score_toxicity(d, d.withColumnRenamed("text", "toxic"))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
