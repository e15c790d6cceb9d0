"""Per-group limits, take-while and positions against plain Python on random rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfwise.operators.tables import limit_per_group, positions, take_while


def rows(seed, n=300):
    rng = random.Random(seed)
    # one hot group holds a third of the rows
    # a null group key is a group of its own
    return [(("hot" if rng.random() < 0.33 else (None if rng.random() < 0.05 else f"g{rng.randrange(20)}")), i,
             rng.random() < 0.8) for i in range(n)]


def test_limit_per_group(spark):
    data = rows(1)
    df = spark.createDataFrame(data, "g string, pos long, ok boolean")
    got = sorted(((r.g or ""), r.pos) for r in limit_per_group(df, ["g"], [F.col("pos")], 3).collect())
    want = []
    for g in {r[0] for r in data}:
        want += [((g or ""), p) for _, p, _ in sorted((r for r in data if r[0] == g), key=lambda r: r[1])[:3]]
    assert got == sorted(want)


def test_take_while(spark):
    data = rows(2)
    df = spark.createDataFrame(data, "g string, pos long, ok boolean")
    got = sorted(((r.g or ""), r.pos) for r in take_while(df, ["g"], [F.col("pos")], F.col("ok")).collect())
    want = []
    for g in {r[0] for r in data}:
        for _, p, ok in sorted((r for r in data if r[0] == g), key=lambda r: r[1]):
            if not ok:
                break
            want.append(((g or ""), p))
    assert got == sorted(want)


def test_positions_follow_order(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = {r.k: r.pos for r in positions(df, "k", partitions=5).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
