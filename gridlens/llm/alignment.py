"""How two tokenizers cut the same texts: shared boundaries, and which tokens stand for the same bytes.

Each text is tokenised whole by both. The ends of both tokenizers' tokens are then
marked on the bytes of a few texts at a time, which gives all groups and links at
once and keeps nothing from one text to the next.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.bytepair import RANK_FILE, encode_text, encoding
from gridlens.llm.exchange import ASKED, CHUNK_BYTES, answered, buckets_for, from_planes, pack, stored
from gridlens.llm.words import small_batches

PIECE_FILE = "piece_bpe_32k.model"
#: Texts are aligned together as soon as they have so many tokens.
WINDOW_TOKENS = 100_000
#: A pair of token ids as one number.
PAIR = 1 << 32
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


class Aligner:
    """Both tokenizers, with the bytes of their tokens.

    A is the byte-level BPE of a rank file, B a sentencepiece model, which puts
    a space before each text; A gets one too.
    """

    def __init__(self, ranks: bytes, model: bytes):
        self.ranks, self.model = ranks, sentencepiece.SentencePieceProcessor(model_proto=model)
        encoder = encoding(ranks)
        self.bytes_a = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
        piece = lambda i: self.model.id_to_piece(i)
        self.bytes_b = [bytes([int(piece(i)[3:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
                        for i in range(self.model.get_piece_size())]
        self.length_a, self.length_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        #: How a token is written in a group: all of A, those of A that end their part, all of B, those of B that do.
        self.written = [b"%d%s" % (i, mark) for size, last in ((len(self.bytes_a), b"|"), (len(self.bytes_b), b";")) for mark in (b",", last) for i in range(size)]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of a text; None if it is empty or either tokenizer's tokens don't give its bytes back."""
        raw = f" {text}".encode()
        b = self.model.encode(text)
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != raw:
            return None
        a = encode_text(f" {text}", self.ranks)
        return (np.array(a, np.int32), np.array(b, np.int32)) if b"".join(map(self.bytes_a.__getitem__, a)) == raw else None

    def align(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[tuple, np.ndarray]]:
        """Per text: n_a, n_b, n_groups, n_links and groups_sha256; and its linked pairs.

        Between two neighbouring ends of tokens, of either side, lies one pair of
        overlapping tokens. A group ends where tokens of both sides end.
        """
        a, b = (np.concatenate(side) for side in zip(*texts))
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.zeros(int(end_a[-1]) + 1, np.uint8)
        ends[end_a] = 1
        ends[end_b] += 2
        at = np.flatnonzero(ends)
        of_a, of_b, shared = (ends[at] & 1) > 0, ends[at] > 1, ends[at] == 3
        group = np.cumsum(shared) - shared
        pairs = a[np.cumsum(of_a) - of_a] * np.int64(PAIR) + b[np.cumsum(of_b) - of_b]
        names = np.concatenate([a + len(self.bytes_a) * shared[of_a], 2 * len(self.bytes_a) + b + len(self.bytes_b) * shared[of_b]])
        names = names[np.argsort(np.concatenate([2 * group[of_a], 2 * group[of_b] + 1]), kind="stable")]
        last = np.searchsorted(at, end_a[np.cumsum([len(x) for x, _ in texts]) - 1], side="right")
        name = link = 0
        for (own_a, own_b), end in zip(texts, last.tolist()):
            n_a, n_b = len(own_a), len(own_b)
            digest = hashlib.sha256(b"".join(map(self.written.__getitem__, names[name:name + n_a + n_b].tolist()))[:-1]).hexdigest()
            yield (n_a, n_b, int(shared[link:end].sum()), end - link, digest), pairs[link:end]
            name, link = name + n_a + n_b, end


@lru_cache(maxsize=1)
def aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def align_chunk(tools: Aligner, texts: Iterable[str]) -> tuple[list[tuple], list[np.ndarray]]:
    """Per text: n_a, n_b, n_groups, n_links and groups_sha256; and its linked pairs."""
    rows, pairs = [], []
    waiting: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def align_waiting() -> None:
        for k, found in zip(waiting, tools.align(list(waiting.values())) if waiting else ()):
            rows[k], pairs[k] = found
        waiting.clear()

    size = 0
    for k, text in enumerate(texts):
        rows.append((0, 0, 0, 0, ""))
        pairs.append(np.zeros(0, np.int64))
        if tokens := tools.tokens(text):
            waiting[k] = tokens
            size += len(tokens[0]) + len(tokens[1])
        if size >= WINDOW_TOKENS:
            align_waiting()
            size = 0
    align_waiting()
    return rows, pairs


def pair_counts(keys: np.ndarray, times: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """For each entry, how often its pair is linked in all chunks, doubled, plus one if no pair with the same B id has more."""
    pair, back = np.unique(keys, return_inverse=True)
    count = np.zeros(len(pair), np.int64)
    np.add.at(count, back, times.astype(np.int64))
    _, of_b = np.unique(pair % PAIR, return_inverse=True)
    highest = np.zeros(of_b.max() + 1, np.int64)
    np.maximum.at(highest, of_b, count)
    return (2 * count + (count == highest[of_b]))[back].astype(np.uint64)


def align_tokenizers(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Compare the tokens of A (rank file) and B (sentencepiece model) for every text of docs (doc_id, text).

    n_a and n_b count a document's tokens, n_groups the smallest runs of tokens
    that cover the same bytes in both, n_links the overlapping pairs of an A and
    a B token. Over all documents, each pair of ids is counted; count_sum adds
    these counts over a document's links, and n_best says for how many of them
    no other A id is linked more often with that B id. groups_sha256 is the
    digest of all groups as `a1,a2|b1;a3|b2,b3`.

    A null or empty text, or one that either tokenizer changes, has zeros and an
    empty digest. Texts may be of any length; other columns are ignored, and
    repeated rows count each.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as ranks, open(piece_file, "rb") as pieces:
        files = spark.sparkContext.broadcast((ranks.read(), pieces.read()))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = buckets_for(1 + size // CHUNK_BYTES)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of each document, and rows that ask for the counts of the chunk's pairs; a chunk is a batch of a few megabytes."""
        tools = aligner(*files.value)
        for number, batch in enumerate(small_batches(batches, max_bytes=CHUNK_BYTES)):
            chunk = (TaskContext.get().partitionId() << 32) + number
            rows, pairs = align_chunk(tools, [text or "" for text in batch["text"].to_pylist()])
            pair, back, times = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            bucket = pair % PAIR % buckets  # all pairs of one B id meet
            order = np.argsort(bucket, kind="stable")
            place = np.argsort(order).astype(np.int32)[back]
            ends = np.cumsum([len(p) for p in pairs])
            links = [place[end - len(p):end].tobytes() for p, end in zip(pairs, ends.tolist())]
            found = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), map(list, zip(*rows))))
            documents = pa.table({"chunk": [chunk] * len(rows), "doc_id": batch["doc_id"], **found, "links": pa.array(links, pa.binary())})
            asked = pack(chunk, bucket[order], buckets, pair[order], times[order].astype(np.uint32))
            yield from pa.concat_tables([documents, asked], promote_options="default").select(columns).combine_chunks().to_batches()

    schema = f"{ASKED}, {DOCUMENT}"
    columns = [part.split()[0] for part in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = stored(texts.mapInArrow(align, schema), spark)()
    answers = answered(aligned.filter("bucket IS NOT NULL").select("chunk", "bucket", "size", "keys", "extra"), pair_counts, np.int64, np.uint32)

    def add_counts(documents: pa.Table, answers: pa.Table) -> pa.Table:
        parts = answers.sort_by("bucket")["answer"].to_pylist()
        value = np.concatenate([np.zeros(0, np.uint64), *(from_planes(p, np.uint64) for p in parts)]).astype(np.int64)
        own = [value[np.frombuffer(x, np.int32)] for x in documents["links"].to_pylist()]
        sums = {"n_best": pa.array([int((v & 1).sum()) for v in own], pa.int64()), "count_sum": pa.array([int((v >> 1).sum()) for v in own], pa.int64())}
        return pa.table({name: sums[name] if name in sums else documents[name] for name in [part.split()[0] for part in RESULT.split(", ")]})

    documents = aligned.filter("bucket IS NULL").drop("bucket", "size", "keys", "extra")
    return documents.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(add_counts, RESULT)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokenizer of TOKENIZER_DIR cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
