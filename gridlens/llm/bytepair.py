"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.words import small_batches

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Longer texts are encoded in pieces of about so many characters.
PIECE_CHARS = 100_000
#: No match of the pattern runs on into white space, so a text may be cut in front of it.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: White space too long for the pattern, whose look-ahead goes back over all of it.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding that a rank file's content describes, built once per process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries; a stretch without any stays whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, ranks: bytes) -> list[int]:
    """The ids of a text of any length.

    The pattern takes white space as one match, but leaves its last character to
    a word that follows; long white space is cut there and encoded without it.
    """
    ids, start = [], 0
    for space in LONG_SPACE.finditer(text) if len(text) > 10_000 else ():
        end = space.end() - (space.end() < len(text))
        ids += [i for part in pieces(text[start:space.start()]) for i in encoding(ranks).encode_ordinary(part)]
        ids += encoding(ranks, r"\s+").encode_ordinary(text[space.start():end])
        start = end
    return ids + [i for part in pieces(text[start:]) for i in encoding(ranks).encode_ordinary(part)]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return doc_id and token_ids of every text; a null or empty text has no tokens.

    Other columns are ignored. The rank file (about a megabyte, of the size of
    the vocabulary) is read by the caller and sent to the executors.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [encode_text(text or "", ranks.value) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, token_ids array<int>")


def decode_tokens(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Add `decoded`, the raw bytes of token_ids; they need not be valid UTF-8. Null ids give no bytes."""
    with open(rank_file, "rb") as f:
        ranks = tokens.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                decoded = [encoder.decode_bytes(ids or []) for ids in part["token_ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["token_ids"], pa.array(decoded, pa.binary())],
                                                 ["doc_id", "token_ids", "decoded"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode, decode again, and describe both: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    both = decode_tokens(encode_documents(docs, rank_file), rank_file)
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes that they decode to."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
