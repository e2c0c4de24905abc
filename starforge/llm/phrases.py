"""Remove phrases that occur earlier in the corpus.

A word goes if some run of ``WINDOW`` words around it also starts earlier: in a document of
smaller id, or before in the same one. Shards of possibly recurring stretches are confirmed word
by word: windows that at least two places share become the patterns of an Aho-Corasick automaton,
one per shard, and all stretches are streamed through it to locate every occurrence.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.corpus import read_corpus_table
from starforge.llm.hashing import WORD_BASE, Rolling, hashed_words
from starforge.llm.repeats import OFTEN, Anchors, Stretch, pick_anchors, remove_repeats

WINDOW = 20
GRAM = 8


def _anchors(texts: pa.Array) -> Iterator[Anchors]:
    for words in hashed_words(texts):
        windows = words.run_starts(WINDOW)
        if not len(windows):
            continue
        at = np.arange(len(words.hashes) - GRAM + 1)
        begins, anchors = pick_anchors(Rolling(words.hashes, WORD_BASE).hash(at, at + GRAM), windows, WINDOW - GRAM + 1, join_equal=False)
        first, last = windows[begins], windows[np.append(begins[1:], len(windows)) - 1]
        start_of_text = (np.cumsum(words.counts) - words.counts)[words.text[first]]
        yield Anchors(words.first + words.text[first], first - start_of_text, last - start_of_text, anchors)


def _cut(text: bytes):
    words = text.split()  # at ASCII white space
    return lambda start, end: b" ".join(words[start:end])


def locate(stretches: list[Stretch]) -> Iterator[tuple[int, int, int, int]]:
    """The windows of the stretches that start earlier elsewhere, runs of them joined."""
    numbers: dict[bytes, int] = {}
    first: dict[bytes, Stretch] = {}
    for stretch in sorted(stretches):
        # All of a later copy goes; only the first can hold windows that are new.
        if (kept := first.setdefault(stretch.content, stretch))[:3] != stretch[:3]:
            yield *stretch[:3], stretch.start + stretch.content.count(b" ") + 1
    texts = {s: tuple(numbers.setdefault(w, len(numbers)) for w in s.content.split(b" ")) for s in first.values()}
    windows = Counter(words[i:i + WINDOW] for words in texts.values() for i in range(len(words) - WINDOW + 1))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for number, (window, count) in enumerate(windows.items()):
        if count > 1:
            automaton.add_word(window, number)
    if not len(automaton):
        return
    automaton.make_automaton()
    earliest: dict[int, tuple[int, int, int]] = {}
    for (id_, key, start, _), words in texts.items():  # in order of place
        run = None
        for last, pattern in automaton.iter(words):
            place = id_, key, start + last + 1 - WINDOW
            if earliest.setdefault(pattern, place) < place:
                if run and place[2] <= run[1]:
                    run = run[0], place[2] + WINDOW
                else:
                    if run:
                        yield id_, key, *run
                    run = place[2], place[2] + WINDOW
        if run:
            yield id_, key, *run


def _finish(text: bytes, ranges: list[tuple[int, int | None]]) -> tuple[int, int, str]:
    words = text.split()
    gone = bytearray(len(words))
    for start, end in ranges if len(words) >= WINDOW else ():
        end = len(words) if end is None else end
        gone[start:end] = b"\1" * (end - start)
    kept = [word for word, out in zip(words, gone) if not out] if any(gone) else words
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def remove_phrases(docs: DataFrame, often: int = OFTEN) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its words, how many go, and a hash of those that stay.

    ``kept_sha256`` is over the remaining words, joined by one space. Null and empty texts have no
    words. A null doc_id comes before all others. Of rows that share a doc_id, one counts as the
    earlier by its text; rows that repeat both are one document and get the same result. Other
    columns are ignored. ``often`` only decides how the work is spread (see ``remove_repeats``).
    """
    return remove_repeats(docs, WINDOW, _anchors, _cut, locate, True, _finish,
                          {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()},
                          "n_words long, n_removed long, kept_sha256 string", often)


def remove_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    return remove_phrases(read_corpus_table(spark, folder, "documents"))
