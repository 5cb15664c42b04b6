"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees shard by shard.

A fingerprint has 64 bits, each the majority vote of the hashes of a document's shingles, so
texts that differ a little differ in few bits. Documents whose fingerprints differ in at most
``max_bits`` bits link, and linked documents form groups.

Comparing all fingerprints with one tree would need every fingerprint in one place. Instead the
distinct fingerprints are cut into shards so that any two within the distance share at least one
shard: the bits are divided into ``blocks`` blocks, and since ``max_bits`` differing bits touch at
most that many blocks, the others agree; each choice of agreeing blocks gives one shard key. A
shard's tree is built and searched where the shard's rows are. A shard too large for one tree is
split into parts, and each pair of parts is searched by a task of its own, so no task or driver
ever holds an unbounded group, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwarehouse.llm.bk_tree import linked_groups
from epiwarehouse.llm.components import connected_components
from epiwarehouse.operators import materialize

SEED = 42
BITS = 64


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: ASCII letters in lower case, words joined by single blanks."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts.tolist(), ends[shingle_words - 1 :].tolist(), strict=False)
    digest = xxhash.xxh64_intdigest
    total = len(words) - shingle_words + 1
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, total)
    votes = np.zeros(BITS, dtype=np.int64)
    for first in range(0, total, 1 << 14):
        part = hashes[first : first + (1 << 14)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(votes * 2 > total, bitorder="little")
    return int(majority.view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a signed 64-bit number; 0 without words or text."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            raw = texts.cast(pa.binary()).to_pylist()
            prints = (text_fingerprint(text or b"", shingle_words) for text in raw)
            values = np.fromiter(prints, np.uint64, len(texts))
            yield pa.array(values.view(np.int64))

    return simhash(text)


def shard_keys(value: Column, max_bits: int, blocks: int) -> Column:
    """The shard keys of a fingerprint: every choice of ``blocks - max_bits`` of its blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def _links_in_shards(max_bits: int):
    """Searches the shards of a partition sorted by shard; yields each value with its group."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard_links(values: np.ndarray, part: np.ndarray, halves: bool):
            mask = part == part.max() if halves else None
            first = linked_groups(values.view(np.uint64), max_bits, mask)
            moved = first != np.arange(len(values))
            return values[moved], values[first[moved]]

        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if held:
                rows = np.concatenate([*held, rows])
            changes = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            last = changes[-1] if len(changes) else 0
            held = [rows[last:]]
            yield from _batch(_small_and_large(rows[:last], changes[:-1], shard_links, max_bits))
        for rows in held:
            yield from _batch(_small_and_large(rows, np.zeros(0, int), shard_links, max_bits))

    return search


def _small_and_large(rows, changes, shard_links, max_bits: int):
    """Links within each shard of ``rows`` (shard, low part, high part, own part, value)."""
    if len(rows) < 2:
        return
    bounds = np.concatenate([[0], changes, [len(rows)]])
    sizes = np.diff(bounds)
    pairs = bounds[:-1][sizes == 2]
    one, two = rows[pairs, 4], rows[pairs + 1, 4]
    near = np.bitwise_count((one ^ two).view(np.uint64)) <= max_bits
    yield one[near], two[near]
    for at in np.flatnonzero(sizes > 2):
        shard = rows[bounds[at] : bounds[at + 1]]
        yield shard_links(
            np.ascontiguousarray(shard[:, 4]), shard[:, 3], bool(shard[0, 1] != shard[0, 2])
        )


def _batch(links) -> Iterator[pa.RecordBatch]:
    found = [pair for pair in links if len(pair[0])]
    if found:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([p[i] for p in found])) for i in (0, 1)], names=["a", "b"]
        )


def near_links(
    values: DataFrame, max_bits: int, blocks: int = 6, tree_size: int = 8192
) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``values(value)`` within ``max_bits`` bits.

    ``values`` must be distinct. Not every close pair is listed: a group of n values gives about
    n links per shard, enough to connect it.
    """
    shards = materialize(
        values.select("value", F.explode(shard_keys(F.col("value"), max_bits, blocks)).alias("shard")),
        "simhash-shards",
    )
    large = (
        shards.groupBy("shard").count().where(F.col("count") > tree_size)
        .select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("value"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1))
    placed = (
        shards.join(large, "shard", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("shard", "value", own.alias("own"), other.alias("other"))
        .select(
            "shard",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "own",
            "value",
        )
    )
    return (
        placed.repartition("shard", "low", "high")
        .sortWithinPartitions("shard", "low", "high")
        .mapInArrow(_links_in_shards(max_bits), "a bigint, b bigint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    blocks: int = 6,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents that links reach, the document itself
    included. Documents without words have fingerprint zero and link like any other; equal
    fingerprints (copies, repeated rows) are one node of the graph whatever their number. Missing
    ids take part but cannot name a group. An empty table gives an empty result.
    """
    prints = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            fingerprint(F.col(text_col), shingle_words).alias("value"),
        ).withColumn("value", F.coalesce("value", F.lit(0).cast("long"))),
        "simhash",
    )
    nodes = prints.groupBy("value").agg(F.min("doc_id").alias("low"))
    links = near_links(nodes.select("value"), max_bits, blocks)
    labels = connected_components(links).withColumnRenamed("node", "value")
    rooted = materialize(
        nodes.join(labels, "value", "left").withColumn("root", F.coalesce("component", "value")),
        "simhash-groups",
    )
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("value", "component_id")
    return prints.join(named, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), BITS // 4, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with the document of the smallest id of each near-duplicate group, all columns kept.

    ``options`` are those of ``near_duplicate_groups``. Documents without an id stay. The list of
    dropped ids is written first, so Spark knows its size and moves texts only when it is long.
    """
    groups = near_duplicate_groups(docs, id_col, **options)
    stay = groups.where("doc_id = component_id").select("doc_id")
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    dropped = materialize(
        gone.join(stay, "doc_id", "left_anti").select(F.col("doc_id").alias("_dropped_id")),
        "near-duplicates",
    )
    return docs.join(dropped, docs[f"`{id_col}`"] == F.col("_dropped_id"), "left_anti")
