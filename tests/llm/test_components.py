"""Connected components of small graphs."""

from __future__ import annotations

import random

from schemescope.llm.components import connected_components


def test_a_small_graph_takes_few_tasks(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(0, 40) if i % 10] + [(100, i) for i in range(101, 160)]
    rng.shuffle(edges)
    conf = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = connected_components(spark.createDataFrame(edges, "a long, b long"))
        assert found.filter("node <> component").rdd.getNumPartitions() < 16
        got = {r.node: r.component for r in found.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = {i: i // 10 * 10 + 1 for i in range(1, 40) if i % 10} | {10: 1, 20: 11, 30: 21, 40: 31} | dict.fromkeys(range(100, 160), 100)
    assert got == want
