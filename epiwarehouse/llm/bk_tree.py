"""Burkhard-Keller trees over 64-bit fingerprints, and the groups that short distances link.

Each node of a tree holds one fingerprint; its children are keyed by their integer Hamming
distance to it. By the triangle inequality a fingerprint within ``radius`` of a query can only
lie below an edge whose key differs from the query's own distance by at most ``radius``, so a
search follows those edges alone. All queries go down the tree together as arrays, and small
subtrees are kept as flat leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

LEAF_SIZE = 64


@dataclass
class Node:
    """A pivot with its subtrees by distance, or a leaf when there is no pivot."""

    members: np.ndarray
    children: dict[int, Node] = field(default_factory=dict)


def build(values: np.ndarray, members: np.ndarray) -> Node:
    """A tree over ``values[members]``, which must be distinct."""
    if len(members) <= LEAF_SIZE:
        return Node(members)
    pivot, rest = members[:1], members[1:]
    distance = np.bitwise_count(values[rest] ^ values[pivot])
    order = np.argsort(distance, kind="stable")
    keys, starts = np.unique(distance[order], return_index=True)
    parts = np.split(rest[order], starts[1:])
    return Node(pivot, {int(k): build(values, part) for k, part in zip(keys, parts, strict=True)})


def matches(
    node: Node, values: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Goes down the tree with ``queries`` (positions in ``values``) and yields what lies near.

    Each item holds a node's members, the queries that came to it and a boolean table of which
    pairs lie within ``radius``.
    """
    if len(queries) == 0:
        return
    if node.children:
        distance = np.bitwise_count(values[queries] ^ values[node.members[0]]).astype(np.int16)
        yield node.members, queries, (distance <= radius)[None, :]
        for key, child in node.children.items():
            yield from matches(child, values, queries[np.abs(distance - key) <= radius], radius)
        return
    for first in range(0, len(queries), 8192):
        some = queries[first : first + 8192]
        near = np.bitwise_count(values[node.members][:, None] ^ values[some][None, :]) <= radius
        yield node.members, some, near


class Groups:
    """Disjoint sets over positions, merged and looked up as arrays."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, items: np.ndarray) -> np.ndarray:
        found = self.parent[items]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                self.parent[items] = found
                return found
            found = above

    def merge(self, first: np.ndarray, second: np.ndarray) -> None:
        while len(first):
            first, second = self.roots(first), self.roots(second)
            apart = first != second
            first, second = first[apart], second[apart]
            self.parent[np.maximum(first, second)] = np.minimum(first, second)


def _link(groups: Groups, members: np.ndarray, queries: np.ndarray, near: np.ndarray) -> None:
    """Merges the sets of all pairs marked in ``near`` without listing every pair.

    Members that share a query belong together; after that, one member per query is enough.
    """
    touched = near.any(axis=0)
    if not touched.any():
        return
    near, queries = near[:, touched], queries[touched]
    if len(members) > 1:
        table = near.astype(np.float32)
        first, second = np.nonzero(np.triu(table @ table.T, 1))
        groups.merge(members[first], members[second])
    groups.merge(members[near.argmax(axis=0)], queries)


def linked_groups(
    values: np.ndarray, radius: int, tree_part: np.ndarray | None = None
) -> np.ndarray:
    """For each of the distinct ``values``, the position of the first value of its group.

    Values within ``radius`` bits link, directly or through others. With ``tree_part`` (a mask),
    only links between a value inside the part and one outside it are looked for: the tree is
    built on the part and searched with the rest.
    """
    groups = Groups(len(values))
    every = np.arange(len(values))
    inside = every if tree_part is None else every[tree_part]
    queries = every if tree_part is None else every[~tree_part]
    if len(inside) and len(queries):
        for members, asked, near in matches(build(values, inside), values, queries, radius):
            _link(groups, members, asked, near)
    return groups.roots(every)
