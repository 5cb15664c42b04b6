"""Exact, near and line deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from epiwarehouse.llm.bk_tree import linked_groups
from epiwarehouse.llm.components import connected_components
from epiwarehouse.llm.exact_dedup import drop_duplicates, duplicate_groups
from epiwarehouse.llm.line_dedup import drop_shared_lines, line_hash, shared_line_bitmaps
from epiwarehouse.llm.membership import possible_members
from epiwarehouse.llm.simhash_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_links,
    text_fingerprint,
)
from tests.plans import plan_text


def smallest_reachable(nodes, linked):
    """Component labels by plain search; ``linked(a, b)`` tells whether two nodes touch."""
    label = {}
    for node in sorted(nodes):
        if node in label:
            continue
        label[node], todo = node, [node]
        while todo:
            at = todo.pop()
            for other in nodes:
                if other not in label and linked(at, other):
                    label[other] = node
                    todo.append(other)
    return label


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_groups(make_docs, odd_rows, keep, best):
    rows = odd_rows + [(20, "copy"), (21, "copy"), (22, "Copy"), (23, "copy ")]
    got = duplicate_groups(make_docs(rows), keep=keep).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    want = []
    for text, ids in groups.items():
        keeper = best(i for i in ids if i is not None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keeper, len(ids), i == keeper, digest) for i in ids]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_texts_that_share_a_hash_are_not_copies(make_docs):
    docs = make_docs([(i, f"text {i % 7}") for i in range(40)])
    weak = duplicate_groups(docs, hash_text=lambda text: F.substring(text, 1, 4))
    plain = duplicate_groups(docs)
    assert sorted(weak.collect()) == sorted(plain.collect())
    assert plain.where("kept").count() == 7


def test_dropping_copies_keeps_columns_and_one_row(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8, 9]


def test_membership_filter_never_loses_a_member(spark):
    rows = spark.range(5000).withColumn("h", F.xxhash64("id"))
    members = rows.where("id % 50 = 0").select("h")
    found = {r.id for r in possible_members(rows, F.col("h"), members).collect()}
    assert {i for i in range(0, 5000, 50)} <= found
    assert len(found) < 110
    assert possible_members(rows, F.col("h"), members.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat SAT on\tthe mat and É stayed"
    words = "the cat sat on the mat and É stayed".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(text.encode(), 4) == want
    assert text_fingerprint(b"Two  words", 4) == xxhash.xxh64_intdigest(b"two words", 42)
    assert text_fingerprint(b" \n", 4) == 0


def clustered_values(seed: int, clusters: int, size: int) -> list[int]:
    """Distinct 64-bit values in clusters whose members lie a few bits apart."""
    rng = random.Random(seed)
    values = set()
    for _ in range(clusters):
        centre = rng.getrandbits(64)
        for _ in range(size):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 7)):
                value ^= 1 << bit
            values.add(value)
    return sorted(values)


def near(a: int, b: int) -> bool:
    return (a ^ b).bit_count() <= 4


@pytest.mark.parametrize("clusters,size", [(60, 6), (2, 300)])
def test_tree_search_finds_the_groups_of_a_full_comparison(clusters, size):
    values = clustered_values(clusters, clusters, size)
    groups = linked_groups(np.array(values, dtype=np.uint64), 4)
    want = smallest_reachable(values, near)
    assert [values[g] for g in groups] == [want[v] for v in values]


def test_sharded_links_connect_all_close_fingerprints(spark):
    values = clustered_values(3, 40, 12)
    signed = [v - (1 << 64) if v >= 1 << 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "value bigint")
    # Tiny trees force shards to be split into parts.
    links = near_links(frame, 4, tree_size=5)
    label = {r.node: r.component for r in connected_components(links).collect()}
    want = smallest_reachable(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {v: label.get(v, v) for v in signed} == want


def test_components_of_a_long_chain_a_hub_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    hub = [(7, i) for i in range(200, 260)]
    edges = chain + hub + [(1, 1), (None, 3), (7, 200), (200, 7)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    want = {i: 100 for i in range(100, 181)} | {7: 7} | {i: 7 for i in range(200, 260)}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicate_groups(make_docs, odd_rows):
    base = " ".join(f"word{i}" for i in range(400))
    rows = odd_rows + [(30, base), (31, base + " end"), (32, base.upper()), (33, "something else entirely here")]
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicate_groups(make_docs(rows)).collect()}
    prints = [(i, text_fingerprint((t or "").encode(), 4)) for i, t in rows]
    label = smallest_reachable({p for _, p in prints}, near)
    least = defaultdict(lambda: 1 << 60)
    for i, p in prints:
        least[label[p]] = min(least[label[p]], 1 << 60 if i is None else i)
    assert got == {(i, f"{p:016x}", least[label[p]]) for i, p in prints}
    assert {i for i, _, c in got if c == 30} == {30, 31, 32}
    kept = drop_near_duplicates(make_docs(rows))
    assert {31, 32}.isdisjoint({r.doc_id for r in kept.collect()})
    assert "kept" in kept.columns


def strip_key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})


def test_shared_lines_stay_in_one_document(make_docs, odd_rows):
    rng = random.Random(5)
    shared = [f"This is shared line number {i} É" for i in range(6)]
    rows = odd_rows + [(90, "short\n" * 3), (91, "short"), (92, "short")]
    for doc_id in range(100, 160):
        lines = [f"own line of document {doc_id} {i}" for i in range(rng.choice([2, 3, 140]))]
        for line in rng.sample(shared, rng.randint(0, 3)):
            lines.insert(rng.randint(0, len(lines)), rng.choice([line, f"  {line.upper()}\t"]))
        rows.append((doc_id, "\n".join(lines)))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[strip_key(line)].add(doc_id)

    def stays(doc_id, line):
        key = strip_key(line)
        ids = [i for i in holders[key] if i is not None]
        return len(key) < 20 or len(holders[key]) < 3 or doc_id == max(ids)

    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(doc_id, line)]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in drop_shared_lines(make_docs(rows)).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert sum(w[3] for w in want) > 30


def test_lines_that_share_half_a_hash_are_kept_apart(make_docs):
    """Two lines found in two documents each would be in four if 64 bits had to tell them apart."""
    one, two, three = ("a line of its own, " + w * 5 for w in ("one", "two", "three"))
    rows = [(1, one), (2, one), (3, two), (4, two), (5, three), (6, three), (7, three)]

    def half(key):
        return F.lit(1).cast("long"), F.xxhash64(F.lit(1), key)

    docs = make_docs(rows)
    assert {r.doc_id for r in shared_line_bitmaps(docs, hash_line=half).collect()} == {5, 6}
    first, second = line_hash(F.col("text"))
    pairs = docs.select(first.alias("a"), second.alias("b"), F.xxhash64(first, F.lit(1)).alias("c"))
    assert pairs.where("b = c").count() == 0


def test_lines_are_read_in_order_without_another_shuffle(make_docs):
    plan = plan_text(shared_line_bitmaps(make_docs([(1, "x" * 30), (2, "x" * 30)])))
    tree = [line.strip(" +-:").split(" (")[0] for line in plan.split("\n\n")[0].splitlines()]
    at = tree.index("Window")
    assert tree[at : at + 4] == ["Window", "WindowGroupLimit", "Sort", "Exchange"]
    assert tree.count("Exchange") == 4 and plan.count("rangepartitioning") == 1


def test_empty_tables(make_docs):
    none = make_docs([])
    for operator in (duplicate_groups, drop_duplicates, near_duplicate_groups, drop_near_duplicates,
                     drop_shared_lines):
        assert operator(none).count() == 0
