"""Phrases whose words belong together, from a suffix tree that is built in independent parts.

Every occurrence of a word begins a suffix: that word and up to four after it,
cut where its piece of text ends.  A tree of all these suffixes holds each
phrase of up to five words as a node, and the suffixes below a node are the
phrase's occurrences.  The tree is never built as a whole:

1. Words are counted, then pairs of frequent words.  A phrase can't be more frequent
   than its rarest pair, so suffixes are cut at pairs below the threshold as well.
2. Suffixes are partitioned by their first words.  A prefix is made longer until
   it holds a word that is rare enough for all its suffixes to fit the memory of
   one task; prefixes are then dealt to groups of about that size.
3. Each group sorts its suffixes, which puts the leaves of its subtrees in order,
   and reads every node's count as the total of the leaves below it.  The few
   nodes above the partition have leaves in several groups, whose totals are added.
4. A phrase is scored by how much more often its parts meet than by chance, at the
   cut where that says least.

Words travel as 64-bit hashes; their texts are joined to the phrases reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import read_table, stage
from marketlens.llm.shingles import mix, word_hashes

MAX_WORDS = 5
LEAST = 100  # occurrences of a phrase worth reporting
TOP = 2000  # phrases reported per language
GROUP_SUFFIXES = 1_000_000  # suffixes, of 48 bytes each, that a task sorts at a time
HELD_SUFFIXES = 500_000  # suffixes a task gathers before it hands them on
HELD_PAIRS = 4_000_000  # likewise pairs, of eight bytes each
COUNTER_WORDS = 500_000  # distinct words a task counts before it hands them on
CHUNK_TEXTS = 256
NO_LANGUAGE = "und"

BREAK = b"\xff"  # stands in no UTF-8 text
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
CELL_BITS = 20  # tables of frequent words and pairs have that many bits of cells, with 64 hashes each


def split_pieces(texts: list[str | None]) -> list[bytes]:
    """The words of all texts, with A-Z in lower case and BREAK between pieces that no phrase crosses."""
    data = BREAK.join((text or "").encode("utf-8", "surrogatepass") for text in texts)
    return data.lower().translate(BREAKS).replace(BREAK, b" \xff ").split()


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words and breaks) of a (lang, text) batch, some texts at a time."""
    for start in range(0, batch.num_rows, CHUNK_TEXTS):
        part, texts = batch.slice(start, CHUNK_TEXTS), defaultdict(list)
        for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            texts[lang].append(text)
        for lang, own in texts.items():
            yield lang, split_pieces(own)


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` per ``lang``, with its hash as ``id``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in counts.items():
                words.pop(BREAK, None)
                ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
                columns = [pa.array([lang] * len(words), pa.string()), ids, pa.array(words, pa.binary()), pa.array(words.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "id", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, words in by_language(batch):
                counts[lang].update(words)
            if sum(map(len, counts.values())) > COUNTER_WORDS:
                yield from counted()
        yield from counted()

    counted = texts.mapInArrow(count, "lang string, id long, word binary, n long")
    return counted.groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))


def frequent_bits(frequent: DataFrame) -> np.ndarray:
    """A table of eight megabytes, however many there are, with a bit set for every hash in ``id``.

    A rarer word or pair may share a bit; its phrases are then counted in vain.
    """
    place = F.shiftrightunsigned("id", 64 - CELL_BITS - 6)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - CELL_BITS - 6}) & 63 as int))")
    cells = frequent.groupBy(F.shiftrightunsigned(place, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << CELL_BITS, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def combined(columns: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    total = np.zeros(len(columns), np.uint64)
    for k in range(columns.shape[1]):
        total = total * np.uint64(0x9E3779B97F4A7C15) + columns[:, k]
    return mix(total)


def prefix_lengths(suffixes: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Words in the prefix that decides a suffix's group: two, or as many as it takes to reach one that isn't hot."""
    lengths = np.full(len(suffixes), MAX_WORDS)
    for k in range(MAX_WORDS - 1, 0, -1):
        lengths[~np.isin(suffixes[:, k], hot)] = k + 1
    lengths[~np.isin(suffixes[:, 0], hot)] = 2
    return lengths


def has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - CELL_BITS - 6)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def frequent_hashes(tokens: list[bytes], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token, and for each token but the last whether it and the next are frequent words."""
    hashes = np.fromiter(map(word_hashes.__getitem__, tokens), np.uint64, len(tokens))
    known = has_bit(words, hashes) & (hashes != np.uint64(word_hashes[BREAK]))
    return hashes, known[:-1] & known[1:]


def frequent_pairs(texts: DataFrame, words: np.ndarray, groups: int, least: int) -> DataFrame:
    """Hashes (``id``) of all pairs of words with ``least`` occurrences in a language, and of few others.

    Within a group 32 bits of a pair's hash tell it from others: pairs that agree in them are counted as one.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list[np.ndarray]] = defaultdict(list)

        def packed() -> Iterator[pa.RecordBatch]:
            for lang, keys in held.items():
                pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
                parts = (pairs % np.uint64(groups)).astype(np.int64)
                order = np.argsort(parts, kind="stable")
                names, starts = np.unique(parts[order], return_index=True)
                both = np.stack([pairs >> np.uint64(32), counts.astype(np.uint64)]).astype(np.uint32)[:, order]
                blobs = [part.tobytes() for part in np.split(both, starts[1:], axis=1)] if len(names) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names), pa.string()), pa.array(names), pa.array(blobs, pa.binary())], ["lang", "part", "pairs"]
                )
            held.clear()

        size = 0
        for batch in batches:
            for lang, tokens in by_language(batch):
                hashes, known = frequent_hashes(tokens, words)
                held[lang].append(combined(np.column_stack([hashes[:-1], hashes[1:]])[known]))
                size += len(held[lang][-1])
                if size >= HELD_PAIRS:
                    yield from packed()
                    size = 0
        yield from packed()

    def total(group: pa.Table) -> pa.Table:
        both = np.concatenate([np.frombuffer(b.as_py(), np.uint32).reshape(2, -1) for b in group["pairs"]], axis=1)
        pairs, at = np.unique(both[0], return_inverse=True)
        frequent = pairs[np.bincount(at, both[1]) >= least]
        return pa.table({"id": (frequent.astype(np.uint64) << np.uint64(32)).view(np.int64)})

    parts = texts.mapInArrow(gather, "lang string, part long, pairs binary")
    return parts.groupBy("lang", "part").applyInArrow(total, "id long")


def suffixes_of(tokens: list[bytes], words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Suffixes that begin with a frequent pair, a row each, with zeros from the first pair that isn't."""
    hashes, known = frequent_hashes(tokens, words)
    known[known] = has_bit(pairs, combined(np.column_stack([hashes[:-1], hashes[1:]])[known]))
    begins = np.flatnonzero(known)
    rows = np.zeros((len(begins), MAX_WORDS), np.uint64)
    rows[:, 0], rows[:, 1] = hashes[begins], hashes[begins + 1]
    on = np.arange(len(begins))
    for k in range(2, MAX_WORDS):
        on = on[begins[on] + k < len(hashes)]
        on = on[known[begins[on] + k - 1]]
        rows[on, k] = hashes[begins[on] + k]
    return rows


def grouped_suffixes(texts: DataFrame, words: np.ndarray, pairs: np.ndarray, hot: np.ndarray, groups: int) -> DataFrame:
    """Packed suffixes with their counts, by language and ``part``; equal ones of a task are counted together."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list[np.ndarray]] = defaultdict(list)

        def packed() -> Iterator[pa.RecordBatch]:
            for lang, rows in held.items():
                suffixes = np.concatenate(rows)
                _, at, counts = np.unique(combined(suffixes), return_index=True, return_counts=True)
                suffixes = suffixes[at]
                lengths, keys = prefix_lengths(suffixes, hot), np.zeros(len(suffixes), np.uint64)
                for length in range(2, MAX_WORDS + 1):
                    own = lengths == length
                    keys[own] = combined(suffixes[own, :length])
                parts = (keys % np.uint64(groups)).astype(np.int64)
                order = np.argsort(parts, kind="stable")
                packed = np.column_stack([suffixes, counts.astype(np.uint64)])[order]
                names, starts = np.unique(parts[order], return_index=True)
                blobs = [rows.tobytes(order="F") for rows in np.split(packed, starts[1:])] if len(names) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names), pa.string()), pa.array(names), pa.array(blobs, pa.binary())], ["lang", "part", "suffixes"]
                )
            held.clear()

        size = 0
        for batch in batches:
            for lang, tokens in by_language(batch):
                held[lang].append(suffixes_of(tokens, words, pairs))
                size += len(held[lang][-1])
                if size >= HELD_SUFFIXES:
                    yield from packed()
                    size = 0
        yield from packed()

    return texts.mapInArrow(gather, "lang string, part long, suffixes binary")


def node_counts(suffixes: np.ndarray, counts: np.ndarray, hot: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, occurrences) of the nodes at each depth of the subtrees over ``suffixes``.

    Nodes below ``least`` are left out unless they lie above the partition:
    those have more occurrences in other groups.
    """
    lengths = prefix_lengths(suffixes, hot)
    # Most pairs are rare.  All their suffixes go before the rest is sorted.
    _, pair = np.unique(combined(suffixes[:, :2]), return_inverse=True)
    worth = (np.bincount(pair, counts)[pair] >= least) | (lengths > 2)
    suffixes, counts, lengths = suffixes[worth], counts[worth], lengths[worth]
    order = np.lexsort(suffixes.T[::-1])
    suffixes, counts, lengths = suffixes[order], counts[order], lengths[order]
    new = np.ones(len(suffixes), bool)
    new[1:] = suffixes[1:, 0] != suffixes[:-1, 0]
    for depth in range(2, MAX_WORDS + 1):
        new[1:] |= suffixes[1:, depth - 1] != suffixes[:-1, depth - 1]
        starts = np.flatnonzero(new)
        if len(starts):
            totals = np.add.reduceat(counts, starts)
            nodes = (suffixes[starts, depth - 1] != 0) & ((totals >= least) | (lengths[starts] > depth))
            yield suffixes[starts[nodes], :depth], totals[nodes]


def phrase_counts(packed: DataFrame, hot: np.ndarray, least: int) -> DataFrame:
    """Phrases of two words or more with at least ``least`` occurrences: ``lang``, ``path`` (eight bytes per word), ``a``."""

    def build(group: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(b.as_py(), np.uint64).reshape(MAX_WORDS + 1, -1).T for b in group["suffixes"]])
        paths, totals = [], []
        for words, counts in node_counts(rows[:, :MAX_WORDS], rows[:, MAX_WORDS].astype(np.int64), hot, least):
            paths += [row.tobytes() for row in words.astype(">u8")]
            totals += counts.tolist()
        langs = pa.array([group["lang"][0].as_py()] * len(paths), pa.string())
        return pa.table({"lang": langs, "path": pa.array(paths, pa.binary()), "a": pa.array(totals, pa.int64())})

    nodes = packed.groupBy("lang", "part").applyInArrow(build, "lang string, path binary, a long")
    return nodes.groupBy("lang", "path").agg(F.sum("a").alias("a")).filter(F.col("a") >= least)


def n_words(path: str = "path"):
    return (F.octet_length(path) / 8).cast("int")


def without_contained(phrases: DataFrame) -> DataFrame:
    """``phrases`` but for those that occur only inside a longer one.

    If a much longer phrase is as frequent as one inside it, so are all between
    them; comparing with the phrases of one word more is therefore enough.
    """
    longer = phrases.filter(F.octet_length("path") > 16)
    ends = F.octet_length("path") - 8
    inside = F.array(F.substr("path", F.lit(1), ends), F.substr("path", F.lit(9), ends))
    inside = longer.select("lang", "a", F.explode(inside).alias("path")).groupBy("lang", "path").agg(F.max("a").alias("in_longer"))
    return phrases.join(inside, ["lang", "path"], "left").filter("in_longer is null or in_longer < a").drop("in_longer")


def scored(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r``, ``n`` and ``score`` at their lowest-scoring cut; ``parts`` counts all (lang, path)."""
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words() - 1)))
    cuts = cuts.withColumn("left", F.substr("path", F.lit(1), 8 * F.col("cut")))
    cuts = cuts.withColumn("right", F.substr("path", 8 * F.col("cut") + 1, F.octet_length("path")))
    cuts = cuts.join(parts.select("lang", F.col("path").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("path").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    cuts = cuts.join(totals, "lang")
    a, n, left, right = [F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")]
    cuts = cuts.withColumn("above", F.lit(1000).cast("decimal(4,0)") * a * n).withColumn("below", left * right)
    cuts = cuts.withColumn("score", F.expr("above div below"))
    best = F.min(F.struct("score", "cut", "l", "r")).alias("best")
    return cuts.groupBy("lang", "path", "a", "n").agg(best).select("lang", "path", "a", "best.l", "best.r", "n", "best.score")


def collocations(
    docs: DataFrame,
    least: int = LEAST,
    top: int = TOP,
    group_suffixes: int = GROUP_SUFFIXES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of every language by how strongly their words attract each other.

    Phrases have two to five words within one piece of text (pieces end at
    ``.,;:!?`` and line ends) and occur ``least`` times or more.  One that occurs
    only inside a longer phrase is left out.  Returns ``lang``, ``rank``, the
    ``phrase``, its count ``a``, its parts' counts ``l`` and ``r``, the language's
    number of words ``n`` and ``score`` = 1000 * a * n / (l * r), rounded down.
    Null texts have no words, and a null language is ``und``.  Repeated rows
    count as often as they stand there.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    counts = stage(word_counts(texts), "phrase_words")
    totals = stage(counts.groupBy("lang").agg(F.sum("n").alias("n")), "language_sizes")
    frequent = stage(counts.filter(F.col("n") >= least), "frequent_words")
    occurrences = frequent.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Each of these words stands for group_suffixes occurrences, so a terabyte of text gives at most some 100,000.
    hot = frequent.filter(F.col("n") > group_suffixes).select("id").distinct().toArrow()["id"].to_numpy().view(np.uint64)
    groups = -(-occurrences // group_suffixes) + 1
    words = frequent_bits(frequent)
    pairs = frequent_bits(frequent_pairs(texts, words, groups, least))
    packed = grouped_suffixes(texts, words, pairs, hot, groups)
    phrases = stage(phrase_counts(packed, hot, least), "phrases")

    word_path = F.unhex(F.lpad(F.hex("id"), 16, "0"))
    parts = phrases.unionByName(frequent.select("lang", word_path.alias("path"), F.col("n").alias("a")))
    found = scored(without_contained(phrases), parts, totals)
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    found = stage(found.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top), "phrases_by_score")

    ids = F.transform(F.sequence(F.lit(0), n_words() - 1), lambda k: F.substr("path", 8 * k + 1, F.lit(8)))
    spelled = found.select("lang", "path", F.posexplode(ids).alias("at", "word_path"))
    spelled = spelled.join(frequent.select("lang", word_path.alias("word_path"), F.col("word").cast("string").alias("word")), ["lang", "word_path"])
    named = spelled.groupBy("lang", "path").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = named.select("lang", "path", F.array_join("words.word", " ").alias("phrase"))
    in_order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.join(named, ["lang", "path"]).withColumn("rank", F.row_number().over(in_order).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in all documents."""
    return collocations(read_table(spark, folder, "documents"))
