"""Count the tokens of each text by byte-pair merging, without producing token ids.

A text starts as one symbol per character. A heap holds the adjacent pairs that the vocabulary
can merge; the pair of lowest rank, leftmost on ties, is merged again and again, over a linked
list of the symbols. The count is the number of initial symbols minus the merges, where a
character that the vocabulary lacks counts as its UTF-8 bytes.

No vocabulary entry goes on past a word's end, so merging runs over one word, with the spaces
before it, at a time. Words recur, so their counts are remembered, up to a bound.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starforge.llm.corpus import read_corpus_table, text_or_empty

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
REMEMBERED_WORDS = 1_000_000
PLACE = (1 << 40) - 1
SPACE = "▁"  # how the vocabulary writes a space


class TokenCounter(dict):
    """Maps a word, as it stands after a space, to its number of tokens."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        order = sorted(set(ranks.values()))
        number = dict(zip(order, range(len(order))))
        self.places = {piece: number[rank] * (PLACE + 1) for piece, rank in ranks.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
            raise ValueError("the vocabulary has entries that go on past a word's end")

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.merge(SPACE + word.replace(" ", SPACE))
        return count

    def merge(self, text: str) -> int:
        """Heap entries hold a pair's rank, then its place; both fit one number."""
        find, symbols = self.places.get, list(text)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [rank + i for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if (rank := find(pair)) is not None]
        heapify(heap)
        count = n
        while heap:
            entry = heappop(heap)
            i = entry & PLACE
            j = after[i]
            if j >= n or not (left := symbols[i]) or find(pair := left + symbols[j]) != entry - i:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = pair, ""
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := find(pair + symbols[k])) is not None:
                    heappush(heap, rank + i)
            h = before[i]
            if h >= 0 and (rank := find(symbols[h] + pair)) is not None:
                heappush(heap, rank + h)
        return count + sum(len(s.encode()) - 1 for s in symbols if s and s not in self.places)

    def count(self, text: str) -> int:
        """The tokens of a whole text, before which the vocabulary puts one space."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " ":
            return sum(self[stretch[1:]] for stretch in re.findall(" +[^ ]*", " " + text))
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)  # a worker keeps the counts of its words from task to task
def load_counter(model: bytes) -> TokenCounter:
    library = SentencePieceProcessor(model_proto=model)
    if library.normalize(" Ａ  b ") != f"{SPACE * 2}Ａ{SPACE * 2}b{SPACE}":
        raise ValueError("only vocabularies that take texts unchanged are supported")
    ids = range(library.get_piece_size())
    return TokenCounter({library.id_to_piece(i): -library.get_score(i) for i in ids
                         if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))})


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): UTF-8 bytes, tokens, and whether they exceed ``max_tokens``.

    The vocabulary is a sentencepiece BPE model with byte fallback, read on the driver and sent
    to the workers. Null and empty texts have 0 tokens. Repeated rows are counted each; other
    columns are ignored.
    """
    model = Path(model_path).read_bytes()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model)
        for batch in batches:
            tokens = pa.array((counter.count(text.as_py()) for text in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return (texts.select("*", F.octet_length("text").cast("long").alias("n_bytes"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))


def count_tokens_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The tokenizer's folder defaults to the environment variable TOKENIZER_DIR."""
    return count_tokens(read_corpus_table(spark, folder, "documents"),
                        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))
