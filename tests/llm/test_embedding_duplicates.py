"""Near-duplicate embeddings against comparing all pairs, on made-up vectors with odd ones among them."""

import math

import numpy as np
import pytest

from starforge.llm.embedding_duplicates import group_near_embeddings


def _vectors():
    """Groups of near copies of several widths, copies, scaled copies, single vectors and unusable ones."""
    random = np.random.default_rng(4)
    rows = [v for v in random.standard_normal((300, 24))]
    for members, noise in [(40, .02), (60, .055), (30, .09), (2, .04), (2, .04), (3, .05)]:
        middle = random.standard_normal(24)
        rows += [middle + noise * np.linalg.norm(middle) * random.standard_normal(24) for _ in range(members)]
    rows = [v.tolist() for v in rows]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], [1e200 * x for x in rows[2]], rows[330], [1.0, 2.0], [1.0, 2.01], None, [], [0.0] * 24,
             [math.nan] + rows[3][1:], [math.inf] + rows[3][1:], [None] + rows[3][1:]]
    return [(1000 - i, v, "extra") for i, v in enumerate(rows)]


def _all_pairs(rows, cosine):
    usable = [v is not None and len(v) > 0 and None not in v and all(map(math.isfinite, v)) and any(v) for _, v, _ in rows]
    units = [np.array(v) / max(map(abs, v)) if ok else None for ok, (_, v, _) in zip(usable, rows)]
    units = [u / np.linalg.norm(u) if u is not None else None for u in units]
    links = {i: {j for j, w in enumerate(units) if j != i and u is not None and w is not None and len(u) == len(w) and u @ w >= cosine} for i, u in enumerate(units)}
    want = {}
    for i, (vec_id, *_) in enumerate(rows):
        reached, open_ = {i}, [i]
        while open_:
            new = links[open_.pop()] - reached
            reached |= new
            open_ += new
        smallest = min(rows[j][0] for j in reached)
        want[vec_id] = len(links[i]), smallest, vec_id == smallest
    return want


@pytest.mark.parametrize("cosine", [0.95, 0.8])
def test_links_equal_all_pairs(spark, cosine):
    rows = _vectors()
    got = group_near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string"), cosine).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: tuple(r)[1:] for r in got} == _all_pairs(rows, cosine)


def test_large_components_are_compared_in_blocks(spark, monkeypatch):
    from starforge.llm import embedding_duplicates

    monkeypatch.setattr(embedding_duplicates, "BLOCK", 7)
    rows = _vectors()
    got = group_near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == _all_pairs(rows, 0.95)


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (None, [0.0, 1.0]), (None, [-1.0, 0.0]), (None, None)]
    got = group_near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (None, 0, None, True), (None, 0, None, True)], key=str)


def test_no_vectors(spark):
    assert group_near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
