"""Cover trees over many small sets of points at once, with sums that make whole subtrees cheap to assign."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nodes compared with all entries at once, which bounds memory.
NODES_AT_ONCE = 8192


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


@dataclass(frozen=True)
class CoverTrees:
    """One tree for each set. A node is a run of ``order``, and its centre the first point of that run.

    Siblings' centres lie more than their level's reach apart, and every point
    of a node lies within ``radius`` of its centre. Children of a node
    follow each other from ``child`` on; a node without any holds equal points.
    """

    order: np.ndarray  # point numbers
    tree: np.ndarray  # per node: which set it belongs to, then its run and its children
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    children: np.ndarray
    radius: np.ndarray


def build(points: np.ndarray, sets: int) -> CoverTrees:
    """Trees over ``sets`` equally many points each, stored one set after the other.

    Level by level, each node that is wider than the level's reach is cut:
    its centre takes all points within reach, the first point left over
    becomes the next centre, and so on. All nodes of a level are cut together.
    """
    size = len(points) // sets
    order = np.arange(len(points))
    start = np.arange(sets) * size
    columns = {"tree": [np.arange(sets)], "start": [start], "end": [start + size], "child": [], "children": [], "radius": []}
    tree, end, made = columns["tree"][0], columns["end"][0], sets
    while len(start):
        owner = np.repeat(np.arange(len(start)), end - start)
        at = _runs(start, end)
        squared = _squared(points[order[at]], points[order[start]][owner])
        wide = np.maximum.reduceat(squared, np.cumsum(end - start) - (end - start))
        columns["radius"].append(np.sqrt(wide))
        # squared: the largest power of two below the widest node's radius
        reach = 4.0 ** np.floor(np.log2(np.sqrt(max(wide.max(), 1))) - 1e-9) if wide.max() > 1 else 0.25
        left = np.flatnonzero(wide[owner] > 0)
        part = np.zeros(len(at), np.int64)
        number = 0
        while len(left):
            first = np.r_[True, owner[left][1:] != owner[left][:-1]]
            centre = left[first][np.cumsum(first) - 1]
            near = _squared(points[order[at[left]]], points[order[at[centre]]]) <= reach
            part[left[near]] = number
            left = left[~near]
            number += 1
        cut = wide[owner] > 0
        own, part, at = owner[cut], part[cut], at[cut]
        sort = np.lexsort((part, own))  # stable: a centre stays the first point of its run
        order[at] = order[at[sort]]
        own, part = own[sort], part[sort]
        new = np.flatnonzero(np.r_[True, (np.diff(own) != 0) | (np.diff(part) != 0)]) if len(own) else np.zeros(0, np.int64)
        children = np.bincount(own[new], minlength=len(start))
        columns["children"].append(children)
        columns["child"].append(made + np.cumsum(children) - children)
        made += len(new)
        tree, start, end = tree[own[new]], at[new], at[np.r_[new[1:], len(own)] - 1] + 1 if len(new) else at[new]
        for name, value in (("tree", tree), ("start", start), ("end", end)):
            columns[name].append(value)
    return CoverTrees(order, **{name: np.concatenate(values) for name, values in columns.items()})


def _runs(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions of the runs, one after the other."""
    length = end - start
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def assign(trees: CoverTrees, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``trees.order`` with the nearest of their tree's ``entries``: start, end and entry of each.

    A node goes to one entry as a whole where the triangle inequality says so:
    the second-nearest entry is farther from the centre than the nearest one
    by more than twice the radius. Other nodes hand the question to their
    children. Equal distances go to the lower entry.
    """
    waiting = [np.arange(len(entries))] if len(points) else []
    found = []
    while waiting:
        nodes, more = waiting[-1][:NODES_AT_ONCE], waiting.pop()[NODES_AT_ONCE:]
        waiting += [more] if len(more) else []
        squared = _squared(points[trees.order[trees.start[nodes]], None], entries[trees.tree[nodes]])
        nearest = squared.argmin(1)
        least = np.sqrt(squared[np.arange(len(nodes)), nearest])
        squared[np.arange(len(nodes)), nearest] = np.iinfo(np.int64).max
        clear = np.sqrt(squared.min(1)) - least > 2 * trees.radius[nodes] * (1 + 1e-9) + 1e-6
        whole = clear | (trees.children[nodes] == 0)
        found.append((nodes[whole], nearest[whole]))
        rest = nodes[~whole]
        waiting += [_runs(trees.child[rest], trees.child[rest] + trees.children[rest])] if len(rest) else []
    nodes, nearest = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    return trees.start[nodes], trees.end[nodes], nearest
