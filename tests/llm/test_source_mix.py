"""Mixing sources: targets against plain resharing, exact quotas, whole copies."""

from __future__ import annotations

from collections import Counter

from marketlens.llm.source_mix import SourceMix

SCHEMA = "doc_id long, text string, source string, target string"


def documents(spark, sizes: dict[str | None, list[int | None]]):
    """Documents of the given numbers of words per source; None is a null text."""
    rows, number = [], 0
    for source, counts in sizes.items():
        for count in counts:
            text = None if count is None else " ".join(f"w{number}x{k}" for k in range(count))
            rows.append((number, text, source, "own column"))
            number += 1
    return spark.createDataFrame(rows, SCHEMA)


def reshared(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Targets by sharing again and again what passes a limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def test_targets_and_taken_words(spark):
    sizes = {"a": [40, 3, None, 0, 7], "b": [5] * 60, "é": [900, 1, 2], None: [30] * 20, "": [11, 500], "c": [0]}
    rows = SourceMix(documents(spark, sizes), shards=5).of_each().collect()
    words = {source: sum(n or 0 for n in counts) for source, counts in sizes.items()}
    expected = reshared(words)
    by_number = [source for source, counts in sizes.items() for _ in counts]
    assert len(rows) == len(by_number)
    taken = Counter()
    for row in rows:
        source = by_number[row.doc_id]
        taken[source] += row.taken
        assert row.source_size == words[source]
        assert abs(row.target - expected[source]) < 1e-6
        assert row.taken in (0, row.size, 2 * row.size)
        assert all(0 <= shard < 5 for shard in row.shards)
    largest = {source: max(n or 0 for n in counts) for source, counts in sizes.items()}
    for source, target in expected.items():
        assert taken[source] <= target + 1e-6
        assert target - taken[source] <= largest[source]


def test_reruns_agree_and_copies_match_the_mix(spark):
    docs = documents(spark, {"hot": [20] * 4000, "b": [15] * 300, "c": [9] * 500, None: [8] * 10})
    mix = SourceMix(docs, shards=8)
    each = {row.doc_id: (row.taken, sorted(row.shards)) for row in mix.of_each().collect()}
    again = {row.doc_id: (row.taken, sorted(row.shards)) for row in SourceMix(docs.repartition(3), shards=8).of_each().collect()}
    assert each == again
    copies = mix.documents().select("document.doc_id", "document.target", "shard").collect()
    shards = {number: [] for number in each}
    for copy in copies:
        assert copy.target == "own column"
        shards[copy.doc_id].append(copy.shard)
    assert {number: sorted(found) for number, found in shards.items()} == {number: s for number, (_, s) in each.items()}


def test_every_shard_gets_its_share_of_blocks(spark):
    from pyspark.sql import functions as F

    from marketlens.llm.source_mix import shard_ends

    quotas = {"a": 1000, "b": 10, None: 333, "c": 0}
    frame = spark.createDataFrame(list(quotas.items()), "source string, quota long")
    ends = {row.source: row.ends for row in shard_ends(frame, 7, seed=3).collect()}
    assert {source: row[-1] for source, row in ends.items()} == quotas
    dealt = [[end - start for start, end in zip([0, *row], row)] for row in ends.values()]
    totals = [sum(shard) for shard in zip(*dealt)]
    assert max(totals) - min(totals) <= 3
    assert max(dealt[list(ends).index("a")]) < 170
    assert shard_ends(frame, 1, seed=3).select(F.size("ends").alias("n")).first().n == 1


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, {"a": [5, 5], "b": [100]})
    twice = SourceMix(docs.unionByName(docs)).of_each()
    assert twice.count() == 6
    assert SourceMix(docs.limit(0)).of_each().count() == 0
    assert SourceMix(docs.limit(0)).documents().count() == 0
