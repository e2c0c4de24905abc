"""Bucketed top-k per group equals plain sorting, with a hot group."""

import random

from pyspark.sql import functions as F

from starforge.operators.topk import top_k_per_group


def test_top_k_matches_sorting(spark):
    rng = random.Random(11)
    rows = [(0 if rng.random() < 0.6 else rng.randrange(1, 20), f"p{i:05d}", rng.randrange(0, 30))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "g int, item string, n int")
    for spread in (1, 8, 64):
        got = sorted(tuple(r) for r in top_k_per_group(
            df, ["g"], [F.desc("n"), F.asc("item")], 5, spread=spread, tiebreak=["item"])
            .select("g", "rank", "item", "n").collect())
        want = []
        for g in sorted({r[0] for r in rows}):
            ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
            want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ordered)]
        assert got == sorted(want)
