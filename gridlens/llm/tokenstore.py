"""Token ids as ORC files: one row per document, in order of document id.

ORC stores integers run-length encoded and keeps statistics per stripe and per
row group. Rows are sorted by document id and have a Bloom filter on it, so a
reader takes stripes in parallel, and a lookup by id skips nearly all of them.
"""

from __future__ import annotations

import gc
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from gridlens.llm.words import small_batches
from gridlens.session import work_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
STORE = "doc_id long, n_tokens int, token_ids array<int>"
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20), "compression": "zstd"}
#: Words whose ids a process remembers; when there are more it starts anew.
REMEMBERED = 1_000_000


#: Words of visible characters up to Latin Extended-B. Composing changes none of these, and lower case only the letters
#: (but for the dotted capital I, which gains a mark).
LATIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")


class WordIds:
    """The token ids of single words, as bytes of unsigned 32-bit integers, remembered for later texts.

    Latin words are cut by the tokenizer's own split pattern, and each distinct
    piece is encoded once, all new ones in one call that need not split again.
    Other words, and those that hold a special token's text, are encoded whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.pieces_of = regex.compile(json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.piecewise = Tokenizer.from_str(tokenizer)
        self.piecewise.normalizer = normalizers.Lowercase()
        self.piecewise.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def holds_special(self, lowered: bytes) -> bool:
        return any(token in lowered for token in self.special)

    def words_of(self, text: bytes) -> list[bytes]:
        """Lower-case words; those like a special token keep their letter case, on which it depends whether they are one."""
        lowered = text.lower()
        if not self.holds_special(lowered):
            return lowered.split()
        return [word if self.holds_special(word.lower()) else word.lower() for word in text.split()]

    def learn_pieces(self, pieces: list[str]) -> None:
        if not pieces:
            return
        ids = np.array(self.piecewise.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        ends = ((np.flatnonzero(self.ends_piece[ids]) + 1) * 4).tolist()
        raw = ids.tobytes()
        self.pieces.update((piece, raw[a:b]) for piece, a, b in zip(pieces, [0, *ends[:-1]], ends, strict=True))

    def learn(self, words: set[bytes]) -> None:
        """Encode words that are not yet known."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
            self.pieces.clear()
        letters, mixed, whole = {}, {}, []
        for word in words:
            text = word.decode()
            if word.isalpha() or text.isalpha() and LATIN.fullmatch(text):  # bytes are letters only if ASCII
                letters[word] = text
            elif not LATIN.fullmatch(text) or self.holds_special(word.lower()):
                whole.append(word)
            else:
                mixed[word] = self.pieces_of(text)
        self.learn_pieces(list(set(letters.values()).union(*mixed.values()).difference(self.pieces)))
        self.known.update(zip(letters, map(self.pieces.__getitem__, letters.values())))
        self.known.update((word, b"".join([self.pieces[p] for p in pieces])) for word, pieces in mixed.items())
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in whole], add_special_tokens=False)
        self.known.update((word, np.array(e.ids, np.uint32).tobytes()) for word, e in zip(whole, encoded))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text; its words are looked up, and those not found are encoded together."""
        gc.disable()  # nothing here forms a cycle, and searching the long lists of words for one takes time
        try:
            words = list(map(self.words_of, texts))
            found = [list(map(self.known.get, row)) for row in words]
            new = {word for row, ids in zip(words, found) for word, i in zip(row, ids) if i is None}
            if new:
                self.learn(new)
            return [b"".join([self.known[word] if i is None else i for word, i in zip(row, ids)]) for row, ids in zip(words, found)]
        finally:
            gc.enable()


@lru_cache(maxsize=1)
def word_ids(job: str, tokenizer: str) -> WordIds:
    """One memory of word ids per process and job, for the tokenizer with this file content."""
    return WordIds(tokenizer)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text and write doc_id, n_tokens and token_ids to new ORC files below path.

    Each document ends with end_id; a null or empty text has that id only. The
    tokenizer must compose characters, ignore case, drop white space, split by a
    pattern whose matches hold none, encode their bytes, and mark the last token
    of each match by </w>: then a word's ids depend on the word alone. Null ids come first; columns besides doc_id and
    text are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())
    end, job = np.uint32(end_id).tobytes(), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = word_ids(job, source.value)
        for batch in small_batches(batches):
            rows = [ids + end for ids in ids_of.encode(batch["text"].fill_null("").cast(pa.binary()).to_pylist())]
            sizes = np.array([len(row) // 4 for row in rows], np.int32)
            ids = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.frombuffer(b"".join(rows), np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), ids], ["doc_id", "n_tokens", "token_ids"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, STORE).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; filters on doc_id are checked against the files' statistics and Bloom filters."""
    return spark.read.schema(STORE).orc(path)


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens, start (ids of all documents before it) and ids_crc32, all from the stored files."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"]
            raw, edges = memoryview(ids.values.to_numpy()).cast("B"), (ids.offsets.to_numpy().astype(np.int64) * 4).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch["file"], batch["doc_id"], batch["n_tokens"].cast(pa.int64()), pa.array(sums, pa.int64())],
                                             ["file", "doc_id", "n_tokens", "ids_crc32"])

    stored = read_tokens(spark, path).withColumn("file", F.col("_metadata.file_name"))
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    before = F.sum("total").over(Window.orderBy(F.col("first").asc_nulls_first(), "file")) - F.col("total")  # one row per file
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1))
    rows = stored.mapInArrow(checksum, "file string, doc_id long, n_tokens long, ids_crc32 long")
    return rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(files.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC files, read them back, and return where each document lies."""
    path = work_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_offsets(spark, path)
