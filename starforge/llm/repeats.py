"""Bring together the places where texts may repeat each other, without comparing all text.

Both operators that remove repeats look at every window of fixed length (20 words or 50 bytes).
Each window picks the smallest hash among the short grams inside it as its anchor. Equal windows
pick equal anchors, and neighbouring windows mostly share one, so anchors are few. Only anchors
that occur more than once can lead to a repeat.

Equal texts are brought down to one first, and the texts are dealt into blocks of bounded size. A
block sends each of its anchors once, as 32 bits, and learns which of them recur anywhere. It then
cuts out the stretches of text around those, and only these are shuffled, to shards by anchor; a
shard holds every copy of each of its windows. Of equal stretches in one block only the first goes
to the shard; the others are settled at once. An anchor that occurs very often would overfill its
shard, so its stretches are cut into single windows, which spread over all shards by their content.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.corpus import text_or_empty
from starforge.llm.hashing import U64

BLOCK_BYTES = 4 << 20  # bytes of all texts for which there is one block, one bucket of anchors and one shard
OFTEN = 10_000  # an anchor that occurs more often than this has its windows spread over all shards
TEXT_BITS = 32  # for a text's number within its block; above them stands the block
NO_ID = -(1 << 63)  # stands for a null doc_id
RANGE = "id long, text_key long, start int, end int"
RANGE_TYPES = {"id": pa.int64(), "text_key": pa.int64(), "start": pa.int32(), "end": pa.int32()}


class Anchors(NamedTuple):
    """Runs of neighbouring windows with one anchor, in a batch of texts."""

    text: np.ndarray  # number of the text in the batch
    first: np.ndarray  # place of the run's first window in its text
    last: np.ndarray
    anchor: np.ndarray


class Stretch(NamedTuple):
    """A stretch of text around an anchor: all windows of a run."""

    id: int
    text_key: int
    start: int
    content: bytes


def pick_anchors(grams: np.ndarray, windows: np.ndarray, span: int, join_equal: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``windows`` each run of windows with one anchor begins, and the anchors' hashes.

    ``grams`` has the hash of the gram that starts at each place; a window that starts at i holds
    the grams from i to i + span - 1. Of equal hashes the leftmost counts. With ``join_equal``,
    neighbouring runs whose anchors have the same hash are one, as in a text that repeats one letter;
    such a run may hold equal windows.
    """
    ranked = grams & U64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=U64)
    width = 1
    while width * 2 <= span:
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    if width < span:
        ranked = np.minimum(ranked[:width - span], ranked[span - width:])
    chosen = (ranked[windows] & U64(0xFFFFFFFF)).astype(np.int64)
    anchors = grams[chosen]
    told_by = anchors if join_equal else chosen
    begins = np.flatnonzero(np.concatenate([[True], (told_by[1:] != told_by[:-1]) | (windows[1:] != windows[:-1] + 1)])) if len(windows) else windows
    return begins, anchors[begins]


def _table(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * len(columns), columns.values())], list(columns))


def _joined(runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Ranges (text, start, end) with those that touch made one."""
    text = begin = end = None
    for number, start, stop in sorted(runs):
        if number == text and start <= end:
            end = max(end, stop)
            continue
        if text is not None:
            yield text, begin, end
        text, begin, end = number, start, stop
    if text is not None:
        yield text, begin, end


def _copies(contents: pa.Array, ids: np.ndarray, texts: np.ndarray, starts: np.ndarray, within_text: bool) -> tuple[np.ndarray, np.ndarray]:
    """A number for each different content, and which stretches repeat an equal one of an earlier document.

    With ``within_text`` an earlier place in the same document counts too.
    """
    number = contents.dictionary_encode().indices.to_numpy()
    order = np.lexsort((starts, texts, ids, number))
    first = order[np.diff(number[order], prepend=-1) != 0]  # the numbers run from 0 without gaps
    if not within_text:
        return number, ids > ids[first][number]
    copies = np.ones(len(number), bool)
    copies[first] = False
    return number, copies


def remove_repeats(docs: DataFrame, window: int, anchors: Callable[[pa.Array], Iterator[Anchors]],
                   cut: Callable[[bytes], Callable[[int, int], bytes]],
                   compare: Callable[[list[Stretch]], Iterator[tuple[int, int, int, int]]], within_text: bool,
                   finish: Callable[[bytes, list[tuple[int, int | None]]], tuple], columns: dict[str, pa.DataType], schema: str,
                   often: int = OFTEN) -> DataFrame:
    """Find the repeated ranges of each text and pass them to ``finish``, which makes the result.

    ``cut(text)(start, end)`` gives the content of a stretch. ``compare`` gets a shard's
    stretches and yields the ranges (id, text_key, start, end) that repeat an earlier document's,
    or with ``within_text`` also an earlier place's, content. ``finish`` gets a text and its ranges;
    one without an end covers the text, if it has a window at all.

    Of documents with the same text, which a 128-bit hash tells, only the first is looked into: all
    windows of the others start there. The windows of an anchor that occurs more than ``often`` times
    are compared one by one, spread over all shards; this changes no result.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), text_or_empty().alias("text")) \
                .select("id", F.unhex(F.md5("text")).alias("digest"), "text")
    blocks = 1 + (keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [packer.compress(text.as_buffer()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["digest"], pa.array(packed, pa.binary())], ["id", "digest", "packed"])

    def opened(texts: pa.Table) -> tuple[pa.Table, list[bytes]]:
        """A block's rows in the order that numbers its texts, and the texts."""
        texts = texts.sort_by("digest")
        unpacker = zstandard.ZstdDecompressor()
        return texts, [unpacker.decompress(packed) for packed in texts["packed"].to_pylist()]

    def runs_of(texts: list[bytes]) -> Anchors:
        found = list(anchors(pa.array(texts, pa.large_string())))
        return Anchors(*map(np.concatenate, zip(*found))) if found else Anchors(*[np.empty(0, np.int64)] * 3, np.empty(0, U64))

    def bucketed(hashes: np.ndarray) -> np.ndarray:
        """The bucket in the upper half, and what tells anchors apart there in the lower."""
        return (hashes >> U64(32)) % U64(blocks) << U64(32) | hashes & U64(0xFFFFFFFF)

    def sketch(texts: pa.Table) -> pa.Table:
        runs = runs_of(opened(texts)[1])
        marks = bucketed(runs.anchor)
        if not within_text:  # an anchor counts once for each text
            order = np.lexsort((runs.text, marks))
            marks, text = marks[order], runs.text[order]
            marks = marks[np.flatnonzero((np.diff(marks, prepend=U64(0)) != 0) | (np.diff(text, prepend=-1) != 0))]
        marks, counts = np.unique(marks, return_counts=True)
        buckets, begins = np.unique(marks >> U64(32), return_index=True)
        ends = np.append(begins[1:], len(marks))
        low, counts = marks.astype(np.uint32), np.minimum(counts, 0xFFFF).astype(np.uint16)
        block = texts["block"][0].as_py()
        return _table({"bucket": pa.int64(), "block": pa.int64(), "marks": pa.binary(), "counts": pa.binary()},
                      [(int(b), block, low[i:j].tobytes(), counts[i:j].tobytes()) for b, i, j in zip(buckets, begins, ends)])

    def recurring(sketches: pa.Table) -> pa.Table:
        marks = [np.frombuffer(m, np.uint32) for m in sketches["marks"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint16) for c in sketches["counts"].to_pylist()])
        _, number = np.unique(np.concatenate(marks), return_inverse=True)
        totals = np.bincount(number, counts)[number]
        rows, at = [], 0
        for bucket, block, own in zip(sketches["bucket"].to_pylist(), sketches["block"].to_pylist(), marks):
            total = totals[at:at + len(own)]
            at += len(own)
            if (total > 1).any():
                rows.append((block, bucket, own[total > 1].tobytes(), own[total > often].tobytes()))
        return _table({"block": pa.int64(), "bucket": pa.int64(), "marks": pa.binary(), "frequent": pa.binary()}, rows)

    piece_types = {"shard": pa.int64(), **RANGE_TYPES, "anchor": pa.int64(), "content": pa.binary()}

    def pieces(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not len(found) or not len(texts):
            return _table(piece_types, [])
        rows, contents = opened(texts)
        ids, base = rows["id"].to_numpy(), rows["block"][0].as_py() << TEXT_BITS
        buckets = found["bucket"].to_pylist()
        recurs, frequent = (np.concatenate([np.frombuffer(m, np.uint32).astype(U64) | U64(b << 32) for b, m in zip(buckets, found[c].to_pylist())])
                            for c in ("marks", "frequent"))
        runs = runs_of(contents)
        marks = bucketed(runs.anchor)
        chosen = np.flatnonzero(np.isin(marks, recurs))
        spread = np.isin(marks[chosen], frequent)
        text, start, last, anchor = (a[chosen] for a in (runs.text, runs.first, runs.last, (marks >> U64(1)).astype(np.int64)))
        windows = np.where(spread, last - start + 1, 1)  # a spread run gives one stretch for each window
        text, spread, anchor = (np.repeat(a, windows) for a in (text, spread, anchor))
        start = np.repeat(start, windows) + np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        end = np.where(spread, start, np.repeat(last, windows)) + window
        content, number, content_of = [], None, None
        for of_text, i, j in zip(text.tolist(), start.tolist(), end.tolist()):
            if of_text != number:
                number, content_of = of_text, cut(contents[of_text])
            content.append(content_of(i, j))
        for i in np.flatnonzero(spread).tolist():
            anchor[i] = zlib.crc32(content[i])
        content = pa.array(content, pa.large_binary())
        _, copies = _copies(content, ids[text], text, start, within_text)
        open_ = np.flatnonzero(~copies)
        columns = anchor % blocks, ids[text], base + text, start.astype(np.int32), end.astype(np.int32), anchor
        out = pa.table([*(pa.array(c[open_]) for c in columns), content.take(pa.array(open_))], list(piece_types)).cast(pa.schema(piece_types))
        settled = _joined(list(zip(*(c[copies].tolist() for c in (text, start, end)))))
        return pa.concat_tables([out, _table(piece_types, [((base + t) % blocks, int(ids[t]), base + t, i, j, None, None) for t, i, j in settled])])

    def compare_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unsettled = []
        for batch in batches:
            yield batch.filter(batch["content"].is_null()).select(list(RANGE_TYPES))
            unsettled.append(batch.filter(batch["content"].is_valid()))
        shard = pa.Table.from_batches(unsettled)
        if not len(shard):
            return
        content = shard["content"].cast(pa.large_binary()).combine_chunks()
        number, copies = _copies(content, *(shard[c].to_numpy() for c in ("id", "text_key", "start")), within_text)
        yield from shard.select(list(RANGE_TYPES)).filter(pa.array(copies)).to_batches()
        # An anchor whose stretches are all equal leaves nothing to compare.
        anchor = np.unique(shard["anchor"].to_numpy(), return_inverse=True)[1]
        contents_of = np.bincount(anchor[np.unique(number, return_index=True)[1]], minlength=anchor.max() + 1)
        rest = shard.filter(pa.array(~copies & (contents_of[anchor] > 1)))
        found = compare([Stretch(*row) for row in zip(*(rest[c].to_pylist() for c in ("id", "text_key", "start", "content")))])
        yield from _table(RANGE_TYPES, list(found)).to_batches()

    def conclude(texts: pa.Table, ranges: pa.Table) -> pa.Table:
        rows, contents = opened(texts)
        of_text: dict[int, list[tuple[int, int]]] = {}
        for key, start, end in zip(*(ranges[c].to_pylist() for c in ("text_key", "start", "end"))):
            of_text.setdefault(key & (1 << TEXT_BITS) - 1, []).append((start, end))
        out = []
        for number, (id_, last_id, digest, text) in enumerate(zip(*(rows[c].to_pylist() for c in ("id", "last_id", "digest")), contents)):
            out.append((digest, id_, False, *finish(text, of_text.get(number, []))))
            if last_id > id_:
                out.append((digest, id_, True, *finish(text, [(0, None)])))
        return _table({"digest": pa.binary(), "first_id": pa.int64(), "copy": pa.bool_(), **columns}, out)

    # All three steps that read the texts take them by block, so that Spark shuffles them to blocks once.
    texts = (keyed.mapInArrow(pack, "id long, digest binary, packed binary")
             .groupBy("digest").agg(F.min("id").alias("id"), F.max("id").alias("last_id"), F.first("packed").alias("packed"))
             .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(blocks)))).groupBy("block")
    found = (texts.applyInArrow(sketch, "bucket long, block long, marks binary, counts binary")
             .groupBy("bucket").applyInArrow(recurring, "block long, bucket long, marks binary, frequent binary"))
    ranges = (texts.cogroup(found.groupBy("block")).applyInArrow(pieces, f"shard long, {RANGE}, anchor long, content binary")
              .groupBy("shard").applyInArrow(compare_shard, RANGE)
              .withColumn("block", F.shiftright("text_key", TEXT_BITS)))
    results = texts.cogroup(ranges.groupBy("block")).applyInArrow(conclude, f"digest binary, first_id long, copy boolean, {schema}")
    return (keyed.select("id", "digest").join(results, "digest").where(F.col("copy") == (F.col("id") > F.col("first_id")))
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), *columns))
