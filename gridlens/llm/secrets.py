"""Find secrets in texts: known formats, and long tokens that pass a battery of randomness tests.

A token's encoding is the smallest alphabet that holds its characters. Over that
alphabet a chi-squared test checks uniformity, a runs test the alternation of
high and low symbols, and a third test the correlation of neighbours. Ordinary
text fails them, though short pieces sometimes pass. How often is measured on
decoys: as many letters from the text beside each token, and letters drawn as
English uses them, so that a few tokens in a small table can be judged too. For
each class of length and encoding the cut-off is the lowest at which the false
finds expected among its tokens stay below the allowed share of finds.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.exchange import stored
from gridlens.llm.words import small_batches

#: Kind, pattern, the group whose length counts, and its least length.
FORMATS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = [kind for kind, *_ in FORMATS] + ["random"]
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = [DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
             UPPER + LOWER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_",
             UPPER + LOWER + DIGITS + "+/-_"]
CODES = [(frozenset(a), {c: k for k, c in enumerate(a)}, len(a)) for a in ALPHABETS]
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
NOT_LETTERS = re.compile(r"[^A-Za-z]+")
SHORTEST, CLASS_CHARS, CLASSES, BINS = 20, 8, 16, 100
#: Percentage of each letter in English text, a to z.
LETTER_SHARES = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
DRAWN = 500
#: Share of ordinary tokens that may pass a cut-off, however many finds there are: copies of one token are no evidence for each other.
EACH = 0.01
#: Larger alphabets hold letters in both cases, over which ordinary text hardly ever looks uniform. Their tokens have classes of their own.
ONE_CASE = 38
FOUND = ("array<struct<start:int,rank:int,end:int>>", "array<struct<start:int,end:int,length_class:int,score:int,decoy:int,inside:boolean>>")


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def encoding(token: str) -> tuple[frozenset, dict[str, int], int]:
    """The smallest alphabet that holds the token's characters, its symbols' numbers and its size."""
    return next(c for c in CODES if c[0].issuperset(token))


def randomness(token: str, beside: str = "") -> float:
    """P-value of the hypothesis that the token's characters are independent and uniform over its encoding's alphabet.

    With `beside`, the alphabet is the smallest that holds the characters of both.
    """
    _, code, size = encoding(token + beside)
    symbols, n = np.array([code[c] for c in token]), len(token)
    counts = np.bincount(symbols, minlength=size)
    chi = float((counts * counts).sum()) * size / n - n
    uniform = 0.5 * math.erfc((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n) / math.sqrt(2))
    high = symbols >= size / 2
    above = int(high.sum())
    runs, product = 1 + int((high[1:] != high[:-1]).sum()), 2 * above * (n - above)
    spread = product * (product - n) / (n * n * (n - 1))
    alternating = two_sided((runs - product / n - 1) / math.sqrt(spread)) if spread > 0 else 0.0
    centred = symbols - symbols.mean()
    power = float(centred @ centred)
    unrelated = two_sided((float(centred[1:] @ centred[:-1]) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uniform, alternating, unrelated))


def scan(text: str) -> tuple[list[dict], list[dict]]:
    """Spans of the known formats, and every long token with its score, its decoy's score and whether a format covers it."""
    known = [{"start": m.start(), "rank": rank, "end": m.end()} for rank, (_, pattern, group, least) in enumerate(FORMATS)
             if rank or "=" in text or ":" in text for m in pattern.finditer(text) if len(m[group]) >= least]
    known.sort(key=lambda s: (s["start"], s["rank"]))
    tokens = []
    for m in TOKEN.finditer(text):
        start, end = m.span()
        size = end - start
        near = NOT_LETTERS.sub("", text[max(0, start - 3 * size):start])[-size:]
        near = near if len(near) == size else NOT_LETTERS.sub("", text[end:end + 3 * size])[:size]
        both_cases = encoding(m[0])[2] > ONE_CASE
        decoy = -1 if len(near) < size else int(BINS * (randomness(near, m[0]) if both_cases else randomness(near.lower())))
        tokens.append({"start": start, "end": end, "length_class": min(size // CLASS_CHARS, CLASSES - 1) + CLASSES * both_cases, "score": int(BINS * randomness(m[0])),
                       "decoy": decoy, "inside": any(s["start"] < end and start < s["end"] for s in known)})
    return known, tokens


@cache
def drawn_decoys() -> np.ndarray:
    """For each class, how many of DRAWN runs of letters with English frequencies have each score."""
    rnd, n = random.Random(0), np.zeros((2 * CLASSES, BINS + 2))
    for k in range(SHORTEST // CLASS_CHARS, CLASSES):
        for _ in range(DRAWN):
            letters = "".join(rnd.choices(LOWER, LETTER_SHARES, k=max(SHORTEST, k * CLASS_CHARS)))
            n[k, int(BINS * randomness(letters))] += 1
            n[k + CLASSES, int(BINS * randomness(letters, UPPER + DIGITS))] += 1
    return n


def cutoffs(scanned: DataFrame, false_share: float) -> list[int]:
    """Least score of a find for each class, so that at most false_share of the finds are expected to be false; above BINS where none does."""
    token = scanned.select(F.explode("tokens").alias("t")).select("t.*")
    counts = token.groupBy("length_class", F.col("score").alias("bin")).count().withColumn("decoy", F.lit(False)).union(
        token.groupBy("length_class", F.col("decoy").alias("bin")).count().withColumn("decoy", F.lit(True)))
    n = np.zeros((2, 2 * CLASSES, BINS + 2))
    for row in counts.filter("bin >= 0").collect():  # at most 4 x CLASSES x (BINS + 1) rows
        n[int(row["decoy"]), row["length_class"], row["bin"]] = row["count"]
    n[1] += drawn_decoys()
    finds, decoys = n[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
    passing = (decoys + 1) / (decoys[:, :1] + 1)
    allowed = (finds > 0) & (passing <= EACH) & (finds[:, :1] * passing <= false_share * finds)
    allowed[:, 0] = False  # a score of 0 is certain not to be random
    return [int(np.argmax(a)) if a.any() else BINS + 1 for a in allowed]


def scanned_rows(docs: DataFrame, *carried: str) -> DataFrame:
    """The carried columns of every document with what scan() finds in its text; a null text is empty."""
    fields = docs.select(*carried).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), f"known {FOUND[0]}", f"tokens {FOUND[1]}"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.struct([(k, pa.int32()) for k in ("start", "rank", "end")])),
                 pa.list_(pa.struct([*((k, pa.int32()) for k in ("start", "end", "length_class", "score", "decoy")), ("inside", pa.bool_())]))]
        for batch in small_batches(batches, "scanned text"):
            found = [scan(text or "") for text in batch["scanned text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in range(len(fields))), *(pa.array(c, t) for c, t in zip(zip(*found), kinds))],
                                             [*fields.names, "known", "tokens"])

    return docs.select(*carried, F.col("text").cast("string").alias("scanned text")).mapInArrow(find, schema)


def with_spans(scanned: DataFrame, false_share: float) -> DataFrame:
    """Replace `tokens` by `spans`: the known formats and the random tokens outside them, by start and kind."""
    cut = F.array(*map(F.lit, cutoffs(scanned, false_share)))
    extra = F.filter("tokens", lambda t: ~t["inside"] & (t["score"] >= F.element_at(cut, t["length_class"] + 1)))
    extra = F.transform(extra, lambda t: F.struct(t["start"].alias("start"), F.lit(len(FORMATS)).alias("rank"), t["end"].alias("end")))
    return scanned.withColumn("spans", F.array_sort(F.concat("known", extra))).drop("tokens")


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """doc_id with `known` and `spans`: arrays of (start, rank, end), in code points, where rank is a place in KINDS.

    known has the fixed formats only, spans the random tokens too. Texts may be of any length. All columns
    besides doc_id and text are ignored. A null or empty text has no spans; of
    equal rows each is reported.
    """
    return with_spans(stored(scanned_rows(docs, "doc_id"), docs.sparkSession)(), false_share)


def redact_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """The same rows and columns with every secret in `text` replaced by <secret>; touching and overlapping spans by one."""
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), "text")  # keeps the columns apart from those of the scan
    found = with_spans(stored(scanned_rows(rows, "row"), docs.sparkSession)(), false_share)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch["row"].flatten()))
            texts = []
            for text, spans in zip(columns["text"].to_pylist(), batch["spans"].to_pylist()):
                parts, at = [], 0
                for span in spans:
                    parts += [text[at:span["start"]], "<secret>"] if span["start"] > at or not parts else []
                    at = max(at, span["end"])
                texts.append("".join(parts) + text[at:] if parts else text)
            yield pa.RecordBatch.from_arrays(list((columns | {"text": pa.array(texts, pa.string())}).values()), names)

    return found.select("row", "spans").mapInArrow(redact, docs.schema)


def span_text(spans: str) -> F.Column:
    """kind:start:end of every span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def count_of(rank: int) -> F.Column:
    return F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", *map(count_of, range(len(FORMATS))), F.sha2(span_text("known"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
