"""Remove byte strings that an earlier document also holds, with suffix arrays.

A byte goes if some string of ``WINDOW`` bytes around it also starts in a document of smaller id.
Shards of possibly repeated stretches are cut down to the windows whose hash recurs, and sorted by a
difference cover: the suffixes that start at two of every three places are named by their first
three bytes and sorted by names, recursively while names repeat; the remaining suffixes are sorted
by their first byte and the rank behind it, and merged in. Suffixes that share their first ``WINDOW`` bytes then stand next to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.corpus import read_corpus_table
from starforge.llm.hashing import BASE, U64, Rolling, chunks
from starforge.llm.repeats import OFTEN, Anchors, Stretch, pick_anchors, remove_repeats

WINDOW = 50
GRAM = 20


def _anchors(texts: pa.Array) -> Iterator[Anchors]:
    for first_text, data, offsets in chunks(texts):
        if len(data) < WINDOW:
            continue
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        windows = np.flatnonzero(text[WINDOW - 1:] == text[:len(text) - WINDOW + 1])
        if not len(windows):
            continue
        at = np.arange(len(data) - GRAM + 1)
        begins, anchors = pick_anchors(Rolling(data, BASE).hash(at, at + GRAM), windows, WINDOW - GRAM + 1, join_equal=True)
        first, last = windows[begins], windows[np.append(begins[1:], len(windows)) - 1]
        start_of_text = offsets[text[first]]
        yield Anchors(first_text + text[first], first - start_of_text, last - start_of_text, anchors)


def _names(*columns: np.ndarray) -> np.ndarray:
    """Ranks of the rows of equally long columns, from 1; equal rows share a rank."""
    packed = columns[0].astype(U64)
    for column in columns[1:]:
        if int(packed.max(initial=0)).bit_length() + (bits := max(1, int(column.max(initial=0)).bit_length())) > 64:
            packed = np.unique(packed, return_inverse=True)[1].astype(U64)
        packed = packed << U64(bits) | column.astype(U64)
    return np.unique(packed, return_inverse=True)[1] + 1


def suffix_array(values: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, for values from 1 up; a suffix comes before its extensions."""
    n = len(values)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    padded = np.concatenate([values, np.zeros(3, values.dtype)])
    # Places 1 and 2 of each three. The place after a text whose length is 1 more than a multiple of 3 keeps the two halves apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    names = _names(padded[sampled], padded[sampled + 1], padded[sampled + 2])
    order = np.argsort(names) if names.max() == len(names) else suffix_array(names)
    ranks = np.zeros(n + 3, np.int64)
    ranks[sampled[order]] = np.arange(1, len(order) + 1)
    sampled = sampled[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_names(padded[rest], ranks[rest + 1]))]
    # A remaining suffix goes after those sampled ones that are smaller, counted for either kind of place.
    before = np.zeros(len(rest), np.int64)
    for kind, depth in ((1, 1), (2, 2)):
        of_kind = sampled[sampled % 3 == kind]
        both = np.concatenate([of_kind, rest])
        keys = _names(*(padded[both + i] for i in range(depth)), ranks[both + depth])
        before += np.searchsorted(keys[:len(of_kind)], keys[len(of_kind):])
    merged = np.empty(n, np.int64)
    places = before + np.arange(len(rest))
    merged[places] = rest
    free = np.ones(n, bool)
    free[places] = False
    merged[free] = sampled
    return merged


def _recurring_parts(contents: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The parts (number, start, end) of different contents whose windows may occur twice, told by hash.

    Most stretches share only the string around their anchor, so that little is left to sort.
    """
    data = np.frombuffer(b"".join(contents), np.uint8)
    lengths = np.array([len(c) for c in contents])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(contents)), lengths)
    windows = np.flatnonzero(owner[WINDOW - 1:] == owner[:len(owner) - WINDOW + 1])
    hashes = Rolling(data, BASE).hash(windows, windows + WINDOW)
    order = np.argsort(hashes)
    equal = np.flatnonzero(np.diff(hashes[order]) == 0)
    windows = np.unique(windows[order[np.concatenate([equal, equal + 1])]])
    if not len(windows):
        return
    breaks = np.flatnonzero(np.diff(windows) > 1)
    begins, ends = windows[np.append(0, breaks + 1)], windows[np.append(breaks, len(windows) - 1)] + WINDOW
    number = owner[begins]
    yield from zip(number.tolist(), (begins - starts[number]).tolist(), (ends - starts[number]).tolist())


def locate(stretches: list[Stretch]) -> Iterator[tuple[int, int, int, int]]:
    """The strings of the stretches that a document of smaller id also holds, runs of them joined."""
    by_content: dict[bytes, list[Stretch]] = {}
    for stretch in stretches:
        by_content.setdefault(stretch.content, []).append(stretch)
    for content, places in by_content.items():
        first = min(places).id
        yield from ((p.id, p.text_key, p.start, p.start + len(content)) for p in places if p.id > first)
        by_content[content] = [p for p in places if p.id == first]
    if len(by_content) < 2:
        return
    contents = list(by_content)
    parts = list(_recurring_parts(contents))
    if not parts:
        return
    lengths = np.array([end - begin for _, begin, end in parts])
    data = np.frombuffer(b"".join(contents[c][i:j] + b"\0" * 8 for c, i, j in parts), np.uint8)  # room for reading 8 bytes at any place
    starts = np.cumsum(lengths + 8) - lengths - 8
    owner = np.repeat(np.arange(len(parts)), lengths + 8)
    array = suffix_array(data.astype(np.int64) + 1)
    array = array[array - starts[owner[array]] <= (lengths - WINDOW)[owner[array]]]
    same = np.arange(1, len(array))
    words = np.ndarray(len(data) - 7, U64, data, strides=(1,))  # the 8 bytes from each place on
    for depth in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        same = same[words[array[same] + depth] == words[array[same - 1] + depth]]
    group = np.ones(len(array), np.int64)
    group[same] = 0
    group = np.cumsum(group) - 1
    ids = np.array([by_content[contents[c]][0].id for c, *_ in parts])[owner[array]]
    smallest = np.minimum.reduceat(ids, np.flatnonzero(np.diff(group, prepend=-1))) if len(ids) else ids
    repeated = np.sort(array[ids > smallest[group]])
    if not len(repeated):
        return
    breaks = np.flatnonzero(np.diff(repeated) > 1)
    for begin, end in zip(repeated[np.append(0, breaks + 1)].tolist(), repeated[np.append(breaks, len(repeated) - 1)].tolist()):
        number, first, _ = parts[part := owner[begin]]
        offset = int(starts[part]) - first
        for place in by_content[contents[number]]:
            yield place.id, place.text_key, place.start + begin - offset, place.start + end - offset + WINDOW


def _cut(text: bytes):
    return lambda start, end: text[start:end]


def _finish(text: bytes, ranges: list[tuple[int, int | None]]) -> tuple[int, int, int, str]:
    kept, spans, at = [], 0, 0
    for start, end in sorted((s, e or len(text)) for s, e in ranges) if len(text) >= WINDOW else ():
        if start > at or not spans:
            kept.append(text[at:start])
            spans += 1
        at = max(at, end)
    rest = b"".join(kept) + text[at:]
    return len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest()


def remove_substrings(docs: DataFrame, often: int = OFTEN) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its UTF-8 bytes, how many go and in how many spans, and a
    hash of the bytes that stay.

    Null texts are empty. A null doc_id comes before all others. Rows that share a doc_id are one
    document and take nothing from each other. Other columns are ignored.
    ``often`` only decides how the work is spread (see ``remove_repeats``).
    """
    return remove_repeats(docs, WINDOW, _anchors, _cut, locate, False, _finish,
                          {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()},
                          "n_bytes long, n_removed long, n_spans long, kept_sha256 string", often)


def remove_substrings_job(spark: SparkSession, folder: str) -> DataFrame:
    return remove_substrings(read_corpus_table(spark, folder, "documents"))
