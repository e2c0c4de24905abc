"""Align the tokens that two tokenizers give the same text, and count which of them correspond.

Tokenizer A is a byte-level BPE of the ``tokenizers`` library, B a ``sentencepiece`` BPE with byte
fallback. The character offsets of A's tokens and the spans of B's pieces say where tokens end.
Where several tokens lie inside one character, the bytes that each token stands for say it exactly.
Places where a token of both ends cut the text into groups, and within a group every token of A is
linked to every token of B.

Neither tokenizer joins text across a single space between two words, so a word is aligned once,
with the space before it, and remembered, up to a bound.

How many documents link two ids is counted over all documents. The counts go back to the documents
without shuffling every link: the most frequent pairs, a bounded number, are sent to all workers, and
only links of the other pairs are joined.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm.corpus import read_corpus_table, text_or_empty
from starforge.session import fresh_subfolder

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE = "▁"  # how B writes a space
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
REMEMBERED_BYTES = 5_000_000  # of words
BATCH_WORDS = 1 << 18  # words whose links are gathered at once; one text is never split
SENT_PAIRS = 1 << 20  # pairs of ids whose counts every worker holds


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Aligner:
    """Aligns words and remembers them; ``groups`` and the flat arrays are by word number."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_model.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_of_letter()
        a_ids, b_ids = range(self.a.get_vocab_size()), range(self.b.get_piece_size())
        names = [self.a.id_to_token(i) for i in a_ids]
        pieces = [self.b.id_to_piece(i) for i in b_ids]
        self.b_is_byte = np.array([self.b.is_byte(i) for i in b_ids])
        self.a_bytes = [bytes(letters.get(c, 0) for c in name) for name in names]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if byte else piece.replace(SPACE, " ").encode() for piece, byte in zip(pieces, self.b_is_byte)]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.texts_of_ids = np.array([str(i) for i in range(max(len(a_ids), len(b_ids)))], object)
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the piece vocabulary has entries that go on past a word's end")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str | None] = []  # None: the tokens' bytes are not the word's
        self.totals = array("q")  # of each word: A tokens, B tokens, groups, links
        self.pairs, self.links, self.ends = array("q"), array("q"), array("q", [0])

    def learn(self, words: list[str]) -> None:
        """Align new words: together in one text, unless their own white space would run into their neighbours'."""
        together = []
        for word in words:
            if SPACE in word or word[0].isspace() or word[-1] == " ":
                self._align([word], SPACE not in word)
            else:
                together.append(word)
        if together:
            self._align(together, True)

    def _align(self, words: list[str], spelled: bool) -> None:
        data = (" " + " ".join(words)).encode()
        if spelled:
            encoded = self.a.encode(data.decode(), add_special_tokens=False)
            pieces = [(piece.id, piece.end) for piece in self.b.encode(data[1:].decode(), return_type="proto").pieces]
            a, b = np.array(encoded.ids), np.array([i for i, _ in pieces])
            spelled = all(b"".join(map(table.__getitem__, ids.tolist())) == data for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        if not spelled and len(words) > 1:  # find the words that are not what their tokens say
            middle = len(words) // 2
            self._align(words[:middle], True)
            self._align(words[middle:], True)
            return
        first = len(self.groups)
        self.numbers.update(zip(words, range(first, first + len(words))))
        self.characters += len(data)
        if not spelled:
            self.groups.append(None)
            self.totals.extend((0, 0, 0, 0))
            self.ends.append(len(self.pairs))
            return
        spans = np.fromiter(chain.from_iterable(encoded.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        characters = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        # A token that ends inside a character has the span of the whole character.
        a_ends = _exact_ends(characters[spans[:, 1]], np.append(spans[1:, 0] >= spans[:-1, 1], True), self.a_lengths[a])
        # The space that B adds lies before its spans, and a single byte has no span of its own.
        b_ends = _exact_ends(np.array([end for _, end in pieces]) + 1, ~self.b_is_byte[b], self.b_lengths[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words]) if not data.isascii() else np.cumsum([len(word) + 1 for word in words])
        groups_until = np.searchsorted(cuts, word_ends, "right")
        if not np.array_equal(cuts[groups_until - 1], word_ends):
            raise ValueError("a tokenizer joins text across the space between two words")
        self._keep(a, b, np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends), groups_until)

    def _keep(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups_until: np.ndarray) -> None:
        """Store words given as their tokens, the tokens' groups, and where each word's groups end."""
        groups = groups_until[-1]
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        side = np.concatenate([2 * a_group, 2 * b_group + 1])[order]
        after = np.where(np.append(side[1:] == side[:-1], False), 0, 1 + side % 2)
        written = (self.texts_of_ids[np.concatenate([a, b])[order]] + np.array([",", "|", ";"], object)[after]).tolist()
        a_until, b_until = np.searchsorted(a_group, groups_until), np.searchsorted(b_group, groups_until)
        at = 0
        for until in (a_until + b_until).tolist():
            self.groups.append("".join(written[at:until])[:-1])
            at = until
        # Equal ids of a group are counted first, so that a long group stays small.
        (a_group, a, a_times), (b_group, b, b_times) = _counted(a_group, a), _counted(b_group, b)
        b_first, b_count = np.searchsorted(b_group, np.arange(groups)), np.bincount(b_group, minlength=groups)
        repeats = b_count[a_group]
        partner = np.repeat(b_first[a_group] - (np.cumsum(repeats) - repeats), repeats) + np.arange(repeats.sum())
        links = np.repeat(a_times, repeats) * b_times[partner]
        pair_ends = np.searchsorted(np.repeat(a_group, repeats), groups_until)
        links_until = np.concatenate([[0], np.cumsum(links)])[pair_ends]
        totals = np.diff(np.stack([a_until, b_until, groups_until, links_until], 1), axis=0, prepend=0)
        self.totals.frombytes(totals.astype(np.int64).tobytes())
        self.ends.frombytes((pair_ends + len(self.pairs)).astype(np.int64).tobytes())
        self.pairs.frombytes((np.repeat(a, repeats) * len(self.b_bytes) + b[partner]).astype(np.int64).tobytes())
        self.links.frombytes(links.astype(np.int64).tobytes())

    def links_of(self, numbers: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of texts given as word numbers: where each one's pairs end, its different pairs, and their links."""
        text, numbers, times = _counted(text, numbers)
        ends = np.frombuffer(self.ends, np.int64)
        first, length = ends[numbers], ends[numbers + 1] - ends[numbers]
        at = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())
        text, pairs, links = _counted(np.repeat(text, length), np.frombuffer(self.pairs, np.int64)[at],
                                      np.frombuffer(self.links, np.int64)[at] * np.repeat(times, length))
        return np.searchsorted(text, np.arange(texts), "right"), pairs, links


def _exact_ends(ends: np.ndarray, known: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where ``known``, the tokens' ``ends``; elsewhere the last known end plus the tokens' bytes since."""
    at = np.maximum.accumulate(np.where(known, np.arange(len(ends)), -1))
    total = np.cumsum(lengths)
    return np.where(at >= 0, ends[at] + total - total[at], total)


def _counted(group: np.ndarray, value: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values of each group, in order, and how often each occurs."""
    if not len(group):
        return group, value, value
    order = np.lexsort((value, group))
    group, value = group[order], value[order]
    new = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (value[1:] != value[:-1])]))
    times = np.diff(np.append(new, len(group))) if times is None else np.add.reduceat(times[order], new)
    return group[new], value[new], times


@lru_cache(maxsize=1)  # a worker keeps its words from task to task
def load_aligner(byte_model: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_model, piece_model)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"


def _align_texts(doc_ids: pa.Array, texts: list[list[str]], aligner: Aligner) -> pa.RecordBatch:
    """Align texts, each given as its words."""
    aligner.learn(list(set(chain.from_iterable(texts)) - aligner.numbers.keys()))
    hashes, used = [], []
    for words in texts:
        numbers = list(map(aligner.numbers.__getitem__, words))
        groups = list(map(aligner.groups.__getitem__, numbers))
        exact = bool(groups) and None not in groups
        hashes.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if exact else "")
        used.append(numbers if exact else [])
    text = np.repeat(np.arange(len(texts)), [len(numbers) for numbers in used])
    numbers = np.fromiter(chain.from_iterable(used), np.int64, len(text))
    sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(np.frombuffer(aligner.totals, np.int64).reshape(-1, 4)[numbers], axis=0)])
    until = np.searchsorted(text, np.arange(len(texts)), "right")
    totals = np.diff(sums[until], axis=0, prepend=0)
    ends, pairs, links = aligner.links_of(numbers, text, len(texts))
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [doc_ids, *(pa.array(column) for column in totals.T), pa.array(hashes, pa.string()),
         pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(links))],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])


def _aligned(batch: pa.RecordBatch, aligner: Aligner) -> Iterator[pa.RecordBatch]:
    first, texts, words = 0, [], 0
    for text in batch["text"]:
        if words >= BATCH_WORDS:
            yield _align_texts(batch["doc_id"].slice(first, len(texts)), texts, aligner)
            first, texts, words = first + len(texts), [], 0
            if aligner.characters >= REMEMBERED_BYTES:
                aligner.forget()
        text = text.as_py()
        texts.append(BETWEEN_WORDS.split(text) if text else [])
        words += len(texts[-1])
    if texts:
        yield _align_texts(batch["doc_id"].slice(first, len(texts)), texts, aligner)
    if aligner.characters >= REMEMBERED_BYTES:
        aligner.forget()


def align_tokens(docs: DataFrame, byte_model_path: str, piece_model_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its tokens of A and B, groups, links, and the pairs of ids linked.

    ``pairs`` holds each different pair once, as A's id times the size of B's vocabulary plus B's
    id, and ``links`` how often it is linked in the text. ``groups_sha256`` is the hash of all groups,
    written ``a1,a2|b1;a3|b2,b3``. A is given the text after a space, which B adds itself. Null and
    empty texts, and texts that the tokens do not spell exactly, have no tokens: zeros, no pairs and
    an empty hash. Repeated rows are aligned each; other columns are ignored.
    """
    models = Path(byte_model_path).read_bytes(), Path(piece_model_path).read_bytes()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*models)
        for batch in batches:
            yield from _aligned(batch, aligner)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame, b_size: int) -> DataFrame:
    """Per pair of ids: in how many texts it is linked, and whether no pair with the same A id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / b_size)))
    return counts.select("pair", "n", (F.col("n") == highest).alias("best"))


def _most_frequent(counts: DataFrame, most: int) -> tuple[int, pa.Table]:
    """A number of texts that at most ``most`` pairs reach, and those pairs, sorted."""
    by_size = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect()  # 63 rows at most
    least, total = 1 << 63, 0
    for row in by_size:
        total += row["count"]
        if total > most:
            break
        least = 1 << (row["bits"] - 1)
    return least, counts.where(F.col("n") >= F.lit(str(least)).cast("decimal(20)")).toArrow().sort_by("pair")


def score_alignments(spark: SparkSession, docs: DataFrame, byte_model_path: str, piece_model_path: str,
                     sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """The rows of :func:`align_tokens` without their pairs, and how common their links are among all texts.

    ``count_sum`` adds up, over a text's links, in how many texts the two ids are linked; ``n_best``
    counts the links that are their A id's most common ones. The counts of at most ``sent_pairs``
    pairs are held by every worker; the result does not depend on it.
    """
    b_size = SentencePieceProcessor(model_file=piece_model_path).get_piece_size()
    folder = fresh_subfolder(spark, "token-alignment")
    align_tokens(docs, byte_model_path, piece_model_path).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    count_pairs(aligned, b_size).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    least, frequent = _most_frequent(counts, sent_pairs)
    sent = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = sent.value
        for batch in batches:
            pairs, links = batch["pairs"].flatten().to_numpy(), batch["links"].flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(batch["pairs"].value_lengths().to_numpy())])
            at = np.searchsorted(known, pairs)
            at[at == len(known)] = 0
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in
                    ((links * n[at] * found, links * best[at] * found) if len(known) else (links * 0, links * 0))]
            rest = pa.array(np.concatenate([[0], np.cumsum(~found)])[ends], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums),
                 pa.ListArray.from_arrays(rest, pa.array(pairs[~found])), pa.ListArray.from_arrays(rest, pa.array(links[~found]))],
                ["row", "count_sum", "n_best", "pairs", "links"])

    aligned.select("row", "pairs", "links").mapInArrow(
        look_up, "row long, count_sum long, n_best long, pairs array<long>, links array<long>").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rest = (scores.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("of")).select("row", "of.pairs", "of.links")
            .join(counts.where(F.col("n") < F.lit(str(least)).cast("decimal(20)")), F.col("pairs") == F.col("pair"))
            .select("row", (F.col("links") * F.col("n")).alias("count_sum"), F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best")))
    sums = (scores.select("row", "count_sum", "n_best").union(rest).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.drop("pairs", "links").join(sums, "row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def align_tokens_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The tokenizers' folder defaults to the environment variable TOKENIZER_DIR."""
    where = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return score_alignments(spark, read_corpus_table(spark, folder, "documents"), os.path.join(where, BYTE_FILE), os.path.join(where, PIECE_FILE))
