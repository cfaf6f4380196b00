"""Constant-time longest common extension queries using suffix trees (Gusfield, 1997, chapters 6 and 9).

The texts of a block are concatenated into one symbol array, each terminated by `END_SYMBOL`, and each gets
its own tree. The longest common prefix of two suffixes is the string depth of their leaves' lowest common
ancestor, found by a range minimum query over an Euler tour (Bender and Farach-Colton, 2000).
"""

from typing import NamedTuple

import numpy as np

# Terminates every text and sorts before all other symbols.
END_SYMBOL = 0


class Forest(NamedTuple):
    """Suffix trees under a shared root, node 0.

    The path label of an internal node is the `depth` symbols starting at offset `witness`.
    """

    parent: np.ndarray
    depth: np.ndarray
    witness: np.ndarray
    leaf_parent: np.ndarray


def build_suffix_forest(symbols: list[int]) -> Forest:
    """Build each text's suffix tree from left to right, in linear time (Ukkonen, 1995).

    The active point is `symbols[start:pos]`, which ends at or below `node`. Among a node's children, a
    positive number is an internal node and `~start` is the leaf of the suffix that begins at `start`.
    """
    children = [{}]
    suffix_link = [0]
    parent = [0]
    depth = [0]
    witness = [0]
    leaf_parent, start = [0] * len(symbols), 0

    def add_node(
        edges: dict[int, int],
        parent_node: int,
        node_depth: int,
        label_start: int,
        root: int,
    ) -> int:
        children.append(edges)
        suffix_link.append(root)
        parent.append(parent_node)
        depth.append(node_depth)
        witness.append(label_start)
        return len(suffix_link) - 1

    while start < len(symbols):
        node = root = add_node({}, 0, 0, start, len(suffix_link))
        for pos in range(start, symbols.index(END_SYMBOL, start) + 1):
            symbol, pending_link = symbols[pos], 0
            while start <= pos:
                edges, edge_symbol = children[node], symbols[start + depth[node]]
                child = edges.get(edge_symbol)
                if child is None:
                    edges[edge_symbol] = ~start
                    leaf_parent[start] = suffix_link[pending_link] = node
                    pending_link = 0
                else:
                    match_length = pos - start
                    if child > 0 and depth[child] <= match_length:
                        node = child
                        continue
                    expected = symbols[
                        (witness[child] if child > 0 else ~child) + match_length
                    ]
                    if expected == symbol:
                        suffix_link[pending_link] = node
                        break
                    split_node = add_node(
                        {expected: child, symbol: ~start},
                        node,
                        match_length,
                        start,
                        root,
                    )
                    if child > 0:
                        parent[child] = split_node
                    else:
                        leaf_parent[~child] = split_node
                    edges[edge_symbol] = leaf_parent[start] = suffix_link[
                        pending_link
                    ] = split_node
                    pending_link = split_node
                start += 1
                node = suffix_link[node]
    return Forest(
        *(
            np.array(column, np.int32)
            for column in (parent, depth, witness, leaf_parent)
        )
    )


def euler_tour(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return the Euler tour steps at which each internal node is entered and exited back to its parent."""
    parent = forest.parent.tolist()
    top_down = np.argsort(forest.depth, kind="stable")[1:].tolist()
    subtree_steps = [2] * len(parent)
    for node in reversed(top_down):
        subtree_steps[parent[node]] += subtree_steps[node]
    enter = [0] * len(parent)
    next_step = [1] * len(parent)
    for node in top_down:
        enter[node] = next_step[parent[node]]
        next_step[node] = enter[node] + 1
        next_step[parent[node]] += subtree_steps[node]
    return np.array(enter), np.add(enter, subtree_steps) - 1


def build_sparse_table(values: np.ndarray, max_range: int) -> np.ndarray:
    """Build a sparse table for range minimum queries of length up to `max_range`.

    Row k holds the minimum of the 2**k values starting at each index.
    """
    table = np.empty((max(max_range, 1).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        prev_row = table[level - 1]
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
        table[level, -half:] = prev_row[-half:]
    return table


class SuffixTrees:
    """Suffix trees for a block of texts, preprocessed for vectorised queries."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.forest = forest = build_suffix_forest(symbols.tolist())
        self.enter, self.leave = euler_tour(forest)
        depths = np.empty(2 * len(forest.parent), np.int32)
        depths[self.enter], depths[self.leave] = (
            forest.depth,
            forest.depth[forest.parent],
        )
        self.shallowest = build_sparse_table(
            depths, int((self.leave - self.enter)[1:].max())
        )

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct positions in the same text."""
        entry_steps = (
            self.enter[self.forest.leaf_parent[left]],
            self.enter[self.forest.leaf_parent[right]],
        )
        start = np.minimum(*entry_steps)
        stop = np.maximum(*entry_steps) + 1
        level = np.frexp(stop - start)[1] - 1
        return np.minimum(
            self.shallowest[level, start], self.shallowest[level, stop - (1 << level)]
        )

    def suffix_ranks(self) -> np.ndarray:
        """Return each suffix's rank, ordered by text and then lexicographically.

        The rank is the number of leaves to the left of the suffix's own leaf.
        """
        parent, depth, witness, leaf_parent = self.forest
        tour_values = np.zeros(2 * len(parent), np.int64)
        tour_values[self.enter] = np.bincount(leaf_parent, minlength=len(parent))
        prefix_sums = tour_values.cumsum() - tour_values
        subtree_leaves = prefix_sums[self.leave] - prefix_sums[self.enter]

        # List all edges, internal nodes before leaves. Sort siblings by first symbol and roots by position.
        parents = np.concatenate([parent[1:], leaf_parent]).astype(np.int64)
        starts = np.concatenate([witness[1:], np.arange(len(leaf_parent))])
        leaf_counts = np.concatenate(
            [subtree_leaves[1:], np.ones(len(leaf_parent), np.int64)]
        )
        order = np.argsort(
            parents << 32
            | np.where(parents > 0, self.symbols[starts + depth[parents]], starts)
        )
        left_sibling_leaves = np.empty_like(leaf_counts)
        left_sibling_leaves[order] = leaf_counts[order].cumsum()
        left_sibling_leaves -= (
            leaf_counts + (subtree_leaves.cumsum() - subtree_leaves)[parents]
        )

        node_offsets, leaf_offsets = np.split(left_sibling_leaves, [len(parent) - 1])
        tour_values[self.enter[1:]], tour_values[self.leave[1:]] = (
            node_offsets,
            -node_offsets,
        )
        return (tour_values.cumsum()[self.enter][leaf_parent] + leaf_offsets).astype(
            np.int32
        )
