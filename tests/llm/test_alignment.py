"""Tokenizer alignment against byte ranges compared token by token."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from gridlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
#: Invented texts; some look like special tokens, or like how the tokenizers write bytes and spaces.
TEXTS = ["one two three", "one two three", "", None, "Ünïcode ﬁsh 𝄞𝄞 naïveté", "a  b\n\n\tc   ", " lead", "<|endoftext|> <s>x</s> <0x41>", "two▁words",
         "don't 1234567 stop!!!", "x" * 5000, " " * 15_000 + "y", "la " * 4000, "\x00 nul", "日本語 と 한국어"]


def byte_ends(tokens: list[bytes]) -> list[int]:
    total, out = 0, []
    for token in tokens:
        total += len(token)
        out.append(total)
    return out


def expected(texts: list[str | None]) -> list[tuple]:
    bpe = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_FILE))
    letters = {letter: byte for byte in range(256) for letter in [bytes_to_letter(byte)]}
    links, groups, sizes = [], [], []
    for text in texts:
        raw = b" " + (text or "").encode()
        a = bpe.encode(f" {text or ''}", add_special_tokens=False)
        b = pieces.encode(text or "")
        bytes_a = [bytes(letters[c] for c in token) for token in a.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            links.append([]), groups.append([]), sizes.append((0, 0))
            continue
        ends_a, ends_b = byte_ends(bytes_a), byte_ends(bytes_b)
        found, j = [], 0
        for i, x in enumerate(a.ids):
            while ends_b[j] <= ends_a[i] - len(bytes_a[i]):
                j += 1
            k = j
            while k < len(b) and ends_b[k] - len(bytes_b[k]) < ends_a[i]:
                found.append((x, b[k]))
                k += 1
        cuts = sorted(set(ends_a) & set(ends_b))
        groups.append([f"{','.join(x)}|{','.join(y)}" for x, y in zip(grouped(a.ids, ends_a, cuts), grouped(b, ends_b, cuts))])
        links.append(found)
        sizes.append((len(a.ids), len(b)))
    count = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    return [(k, *size, len(group), len(found), sum(count[p] == highest[p[1]] for p in found), sum(count[p] for p in found),
             hashlib.sha256(";".join(group).encode()).hexdigest() if found else "") for k, (size, group, found) in enumerate(zip(sizes, groups, links))]


def grouped(ids: list[int], ends: list[int], cuts: list[int]) -> list[list[str]]:
    """The ids between one cut and the next."""
    out, rest = [], iter(zip(ids, ends))
    for cut in cuts:
        group = []
        for i, end in rest:
            group.append(str(i))
            if end == cut:
                break
        out.append(group)
    return out


def bytes_to_letter(byte: int) -> str:
    """The letter by which byte-level vocabularies write a byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in printable else chr(256 + [b for b in range(256) if b not in printable].index(byte))


def test_groups_and_counts_are_those_of_the_byte_ranges(spark, monkeypatch):
    monkeypatch.setattr(alignment, "WINDOW_TOKENS", 5)
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(TEXTS)], "doc_id long, text string, chunk int").repartition(3)
    found = alignment.align_tokenizers(docs, os.path.join(FOLDER, alignment.RANK_FILE), os.path.join(FOLDER, alignment.PIECE_FILE))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for row, want in zip(sorted(map(tuple, found.select(names).collect())), expected(TEXTS), strict=True):
        assert row == want, TEXTS[row[0]]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, os.path.join(FOLDER, alignment.RANK_FILE), os.path.join(FOLDER, alignment.PIECE_FILE)).count() == 0


def test_memory_does_not_grow_with_the_texts_aligned():
    with open(os.path.join(FOLDER, alignment.RANK_FILE), "rb") as ranks, open(os.path.join(FOLDER, alignment.PIECE_FILE), "rb") as pieces:
        tools = alignment.Aligner(ranks.read(), pieces.read())
    rnd = random.Random(5)
    texts = [" ".join("".join(rnd.choices("abcdefghij", k=9)) for _ in range(200)) for _ in range(101)]
    alignment.align_chunk(tools, texts[:1])
    tracemalloc.start()
    try:
        for text in texts[1:]:
            alignment.align_chunk(tools, [text])
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()
