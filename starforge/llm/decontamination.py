"""Find documents that hold benchmark questions, also with other numbers, names or units.

Each text becomes a template: numbers, capitalised words and units of measure turn into typed
placeholders, other words lose case and punctuation. Runs of ``WINDOW`` template words are hashed
and joined with those of the benchmark. A shared template alone may be chance, so the words behind
the placeholders are compared too: along one alignment of document and question, a value of the
question must always stand for the same value of the document.

Questions too short for a template, or made of little but placeholders, are looked for word for word.
In scripts without spaces each character counts as a word there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import read_corpus_table, settle, text_or_empty
from starforge.llm.hashing import U64, WORD_BASE, Rolling

WINDOW = 10
SHORTEST = 5  # words of the shortest template; it is matched as a whole
FIXED = 0.5  # least share of a window that is not placeholders
BLOCK_WINDOWS = 4_000_000  # benchmark windows that every task holds at once (8 bytes each)
REMEMBERED_WORDS = 500_000
NUMBER, NAME, UNIT = 1, 2, 3
MARKS = ".,;:!?\"'()[]{}<>«»„“”‘’¿¡…*_|-–—"
NUMERIC = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(%|[a-z]{1,3})?")
UNITS = frozenset("mm cm m km in ft yd mi mg g kg lb oz ml cl l s sec min h hr hour hours minute minutes second seconds day days week "
                  "weeks month months year years meter meters metre metres gram grams liter liters litre litres mile miles inch "
                  "inches foot feet pound pounds dollar dollars euro euros cent cents percent degrees kmh mph".split())
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
TOKEN = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+|[^\w\s]")
SCHEMA = "id long, at int, size int, window long, slots array<string>"


class Template(dict):
    """Maps a word to the number of its placeholder, or to a hash of its plain form."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = word.strip(MARKS)
        if NUMERIC.fullmatch(plain):
            code = NUMBER
        elif plain.lower() in UNITS:
            code = UNIT
        elif plain[:1].isupper():
            code = NAME
        else:
            code = xxhash.xxh3_64_intdigest(plain) | 4
        self[word] = code
        return code


TEMPLATE = Template()


def template_windows(text: str, sizes: Iterable[int], wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, int, list[str]]]:
    """Start, size, hash and placeholder values of each window, or of those with a ``wanted`` hash."""
    words = text.split()
    codes = np.fromiter(map(TEMPLATE.__getitem__, words), U64, len(words))
    rolling, fixed = Rolling(codes, WORD_BASE), np.concatenate([[0], np.cumsum(codes > UNIT)])
    for size in sizes:
        at = np.arange(len(words) - size + 1)
        at = at[fixed[at + size] - fixed[at] >= FIXED * size] if len(at) else at
        hashes = rolling.hash(at, at + size)
        if wanted is not None and len(at):
            place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            at, hashes = at[hit := wanted[place] == hashes], hashes[hit]
        for i, window in zip(at.tolist(), hashes.view(np.int64).tolist()):
            yield i, size, window, [words[i + j].strip(MARKS) for j in np.flatnonzero(codes[i:i + size] <= UNIT)]


def _question_size(text: str) -> int:
    return max(SHORTEST, min(WINDOW, len(text.split())))


def verbatim_windows(text: str, sizes: Iterable[int] | None, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, int, list[str]]]:
    """As ``template_windows``, of the words as they are; without ``sizes`` those of a question that has no template."""
    if sizes is None:
        if next(template_windows(text, [_question_size(text)]), None):
            return
        text = text.strip(MARKS + " \t\r\n")
    tokens = TOKEN.findall(text)
    rolling = Rolling(np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), U64, len(tokens)), WORD_BASE)
    for size in sizes or [min(WINDOW, len(tokens))] * bool(tokens):
        at = np.arange(len(tokens) - size + 1)
        hashes = rolling.hash(at, at + size)
        if wanted is not None and len(at):
            at, hashes = at[hit := np.isin(hashes, wanted)], hashes[hit]
        yield from ((i, size, window, []) for i, window in zip(at.tolist(), hashes.view(np.int64).tolist()))


def _windows(texts: DataFrame, sizes: list[int] | None, wanted: np.ndarray | None = None, verbatim: bool = False) -> DataFrame:
    """sizes: None takes ``WINDOW``, or the whole of a shorter text."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(id_, *window) for id_, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist())
                    for window in (verbatim_windows(text, sizes, wanted) if verbatim else template_windows(text, sizes or [_question_size(text)], wanted))]
            types = pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, types)],
                                             ["id", "at", "size", "window", "slots"])

    return texts.mapInArrow(cut, SCHEMA)


def _shared_windows(texts: DataFrame, questions: DataFrame, verbatim: bool = False) -> DataFrame:
    """The windows of ``texts`` that some question has too."""
    blocks = -(-questions.count() // BLOCK_WINDOWS)
    sizes = [r["size"] for r in questions.select("size").distinct().collect()]  # at most WINDOW of them
    shared = questions.select("id", "at", "window", "slots").limit(0)
    for block in range(blocks):
        part = questions.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).select("window").distinct()
        wanted = np.sort(part.toArrow()["window"].to_numpy().view(U64))
        shared = shared.union(_windows(texts, sizes, wanted, verbatim).select("id", "at", "window", "slots"))
    return shared.dropDuplicates(["id", "at", "window"])


def _find_verbatim(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Pairs of a text and a question without a template that it holds as a whole."""
    named = items.distinct().select(F.xxhash64("id", "text").alias("key"), F.col("id").alias("item_id"), "text")
    questions = settle(_windows(named.select(F.col("key").alias("id"), "text"), None, verbatim=True))
    if questions.isEmpty():
        return None
    whole = questions.groupBy(F.col("id").alias("key")).agg(F.count("*").alias("n"))
    return (_shared_windows(texts, questions, True).alias("d").join(questions.alias("q"), "window")
            .groupBy(F.col("d.id").alias("doc_id"), F.col("q.id").alias("key"), (F.col("d.at") - F.col("q.at")).alias("shift"))
            .agg(F.count("*").alias("n")).join(whole, ["key", "n"]).join(named, "key")
            .groupBy("doc_id", "item_id").agg(F.sum("n").alias("n_windows"), F.lit(0).alias("n_changed")))


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark question (item_id, text) that it holds.

    ``n_windows`` counts the shared windows and ``n_changed`` the placeholders filled with another
    value. Questions without a template are found where a text holds all of their words as they are. Null or empty texts and
    rows with a null id match nothing; repeated rows count once; other columns are ignored. The
    benchmark is gone through in blocks of bounded size, so any number of questions will do.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("text"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), text_or_empty().alias("text"))
    questions = settle(_windows(items, None).dropDuplicates(["id", "at", "window"]))
    pairs = F.arrays_zip(F.col("q.slots").alias("q"), F.col("d.slots").alias("d"))
    aligned = (_shared_windows(texts, questions).alias("d").join(questions.alias("q"), "window")
               .groupBy(F.col("d.id").alias("doc_id"), F.col("q.id").alias("item_id"), (F.col("d.at") - F.col("q.at")).alias("shift"))
               .agg(F.count("*").alias("n_windows"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    found = (aligned.where(F.size(F.array_distinct(F.col("pairs")["q"])) == F.size("pairs"))
             .groupBy("doc_id", "item_id").agg(F.sum("n_windows").alias("n_windows"),
                                               F.min(F.size(F.filter("pairs", lambda p: p["q"] != p["d"]))).alias("n_changed")))
    verbatim = _find_verbatim(texts, items)
    if verbatim is None:
        return found
    return found.union(verbatim).groupBy("doc_id", "item_id").agg(F.sum("n_windows").alias("n_windows"), F.min("n_changed").alias("n_changed"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question."""
    return docs.join(find_contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def find_contaminated_job(spark: SparkSession, folder: str) -> DataFrame:
    return find_contaminated(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
