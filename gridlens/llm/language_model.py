"""Score texts with a trigram language model in the form of a weighted backoff automaton.

Each word and each word pair of the training texts is a state. An arc leads
from a state over a word seen after it and bears the word's smoothed
log-probability. For any other word a failure arc leads to the state of the
shorter history: from a pair to its last word, from a word to the root, whose
arcs bear the words' own probabilities. A text is read once from left to right;
the state and the sum of the weights are all that is carried.

The counts come from the whole corpus. Each chunk of documents first gets those
of its own words and pairs, then those of its triples. A triple is only asked
about if both of its pairs also occur in other chunks: otherwise all its
occurrences lie in this chunk, whose own count is complete.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.exchange import ASKED, TOTALS, answered, answers_in_order, buckets_for, chunked, pack, release_shuffles, stored
from gridlens.llm.words import Words, windows

END = np.uint64(0x5851F42D4C957F2D)
#: Added to every word's count, and weight of the shorter history's probabilities in each state, counted in words.
ADDED, BACKOFF = 0.1, 20.0
#: Stands for the log-probability of an arc that does not exist.
NO_ARC = math.inf
OUT = {"doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(),
       "base_score": pa.float64(), "score": pa.float64()}
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Tokens:
    """The lower-cased words and text ends of one chunk, numbered, with its distinct words and word pairs."""

    def __init__(self, table: pa.Table, folds: int):
        table = table.combine_chunks()
        self.ids = table["doc_id"].combine_chunks()
        words = Words(table["text"].combine_chunks(), lower=True)
        self.hashes = np.insert(words.hashes(), words.rows[1:], END)
        self.rows = words.rows + np.arange(len(words.rows))
        self.held_out = np.array([zlib.crc32(str(i).encode()) % folds == 0 for i in self.ids.to_pylist()])
        self.trained = np.repeat(~self.held_out, np.diff(self.rows))
        self.words, self.word = np.unique(self.hashes, return_inverse=True)
        self.pairs, self.first_pair, self.pair, pair_counts = self.sequences(2)
        self.keys = np.concatenate((self.words, self.pairs))
        self.counts = np.concatenate((np.bincount(self.word, self.trained, len(self.words)), pair_counts)).astype(np.uint32)
        self.asked = self.counts * np.uint32(2)
        self.asked[:len(self.words)] += np.uint32(1)  # marks words among word pairs

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct sequences of `size` tokens: hash, first place, number of the one at each place, and count in training texts."""
        hashes, at = windows(self.hashes, self.rows, size)
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        placed = np.zeros(len(self.hashes), np.int64)
        placed[at] = number
        return distinct, at[first], placed, np.bincount(number, self.trained[at], len(distinct))


class Triples:
    """The distinct word triples of one chunk, and which of them may occur in other chunks."""

    def __init__(self, own: Tokens, count: np.ndarray):
        elsewhere = (count > own.counts)[len(own.words):]
        self.keys, first, self.triple, self.counts = own.sequences(3)
        self.before, self.after, self.last = own.pair[first], own.pair[first + 1], own.word[first + 2]
        self.open = np.flatnonzero(elsewhere[self.before] & elsewhere[self.after])


def add_up(keys: np.ndarray, asked: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Each key's count over all chunks."""
    _, back = np.unique(keys, return_inverse=True)
    return np.bincount(back, asked >> np.uint32(1))[back].astype(np.uint64)


def words_and_tokens(keys: np.ndarray, asked: np.ndarray) -> list[int]:
    """Number of distinct words and of tokens in the training texts."""
    seen = (asked & np.uint32(1) > 0) & (asked > 1)
    return [len(np.unique(keys[seen])), int((asked[seen] >> np.uint32(1)).sum(dtype=np.int64))]


def traverse(arcs: Iterable[tuple[int, int, int]], weights: array, targets: array, fail: array, shorter: array) -> float:
    """Log-probability of one text.

    For each token, arcs has the numbers of those that would read it from the
    root, from the last word and from the last pair. Where the current state has
    no such arc, its weight is NO_ARC, and failure arcs lead to the shorter
    history; the root has an arc for every word.
    """
    state, length, total = len(fail), 0, 0.0
    for readers in arcs:
        while (weight := weights[readers[length]]) == NO_ARC:
            total += fail[state]
            state = shorter[state]
            length -= 1
        total += weight
        state = targets[readers[length]]
        if length < 2:
            length += 1
    return total


def text_scores(own: Tokens, count: np.ndarray, chance: np.ndarray, triples: Triples) -> list[float]:
    """Log-probability of each text of a chunk, given the corpus-wide counts of its words, pairs and triples.

    States are numbered as the words and then the pairs are, and the root comes
    last. An arc that reads a word from the root, or a pair's last word from its
    first, has the number of the state it leads to; triples' arcs follow.
    """
    size, root = len(own.words), len(count)
    before, after = own.word[own.first_pair], own.word[own.first_pair + 1]
    after_one = (count[size:] + BACKOFF * chance[after]) / (count[before] + BACKOFF)
    after_two = (triples.counts + BACKOFF * after_one[triples.after]) / (count[size:][triples.before] + BACKOFF)
    weights = np.log10(np.concatenate((chance, after_one, after_two)))
    weights[size:][np.concatenate((count[size:], triples.counts)) == 0] = NO_ARC
    tables = (array("d", weights.tobytes()), array("q", np.concatenate((np.arange(root), size + triples.after)).tobytes()),
              array("d", np.log10(BACKOFF / (count + BACKOFF)).tobytes()), array("q", np.concatenate((np.full(size, root), after)).tobytes()))
    readers = own.word, np.roll(own.pair, 1) + size, np.roll(triples.triple, 2) + root
    return [traverse(zip(*(r[a:b].tolist() for r in readers)), *tables) for a, b in zip(own.rows, own.rows[1:])]


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Log10 probability of every text under a unigram and the trigram model, learnt from nine tenths of the texts.

    Takes doc_id and text and ignores all other columns. held_out marks the
    documents for which crc32 of the id is a multiple of `folds`; they are scored
    but not learnt from. Returns n_tokens (words and the text's end), n_known
    (those seen in training), train_tokens, base_score (unigrams) and score. A
    null text is empty: its end is its only token. A null id reads as "None".
    Texts of any length are read whole.
    """
    spark = docs.sparkSession
    texts, chunks = chunked(docs)
    buckets = buckets_for(chunks)

    def bucket_of(keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        own = Tokens(table, folds)
        return pack(key[0].as_py(), bucket_of(own.keys), buckets, own.keys, own.asked)

    def ask_triples(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        own = Tokens(table, folds)
        triples = Triples(own, answers_in_order(replies, bucket_of(own.keys), buckets, np.uint64))
        keys = triples.keys[triples.open]
        return pack(key[0].as_py(), bucket_of(keys), buckets, keys, triples.counts[triples.open].astype(np.uint32) * np.uint32(2))

    counts = stored(texts.groupBy("chunk").applyInArrow(ask, ASKED).transform(answered, add_up, np.uint64, np.uint32, words_and_tokens), spark)()
    release_shuffles(spark)
    figures = [np.frombuffer(row.answer, np.int64) for row in counts.filter(F.col("chunk") == TOTALS).select("answer").toLocalIterator()]
    n_words, n_tokens = (int(n) for n in np.sum(figures, axis=0)) if figures else (0, 0)
    replies = counts.filter(F.col("chunk") != TOTALS)
    triple_counts = stored(texts.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(ask_triples, ASKED)
                           .transform(answered, add_up, np.uint64, np.uint32), spark)()
    release_shuffles(spark)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = Tokens(table, folds)
        of_triples = replies["of_triples"]
        count = answers_in_order(replies.filter(pc.invert(of_triples)), bucket_of(own.keys), buckets, np.uint64)
        triples = Triples(own, count)
        triples.counts[triples.open] = answers_in_order(replies.filter(of_triples), bucket_of(triples.keys[triples.open]), buckets, np.uint64)
        count = count.astype(np.float64)
        known = count[:len(own.words)]
        chance = (known + ADDED) / max(n_tokens + ADDED * (n_words + 1), ADDED)
        scores = text_scores(own, count, chance, triples)
        return pa.table([own.ids, pa.array(own.held_out), pa.array(np.diff(own.rows)), pa.array(np.add.reduceat((known > 0)[own.word].astype(np.int64), own.rows[:-1])),
                         pa.array(np.full(len(scores), n_tokens)), pa.array(np.add.reduceat(np.log10(chance)[own.word], own.rows[:-1])), pa.array(scores, pa.float64())], list(OUT))

    both = replies.withColumn("of_triples", F.lit(False)).unionByName(triple_counts.withColumn("of_triples", F.lit(True)))
    return texts.groupBy("chunk").cogroup(both.groupBy("chunk")).applyInArrow(score, RESULT)


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under the corpus's own language model."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
