"""Outlines of page trees, and their alignment by simple tree matching.

An outline lists the elements of a page in order, each as its depth and tag.
Neighbours with equal subtrees (the items of a list, the paragraphs of a
story) are one line, so pages of one layout tend to share an outline however
much they tell. Names and ids play no part, as they may change from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np

from logmeter.llm.dom import Node


def outline(root: Node) -> tuple[str, dict[int, int]]:
    """The outline of a tree, and the line of every node by its ``id()``."""
    kinds: dict[tuple, int] = {}
    kind: dict[int, int] = {}
    lines: list[str] = []
    line_of: dict[int, int] = {}

    def classify(node: Node) -> int:
        inner = tuple(k for k, _ in groupby(map(classify, node.children())))
        return kind.setdefault(id(node), kinds.setdefault((node.tag, inner), len(kinds)))

    def place(alike: list[Node], depth: int) -> None:
        line_of.update((id(node), len(lines)) for node in alike)
        lines.append(f"{depth}{alike[0].tag}")
        runs = ([list(run) for _, run in groupby(node.children(), lambda n: kind[id(n)])] for node in alike)
        for same in zip(*runs):
            place([node for run in same for node in run], depth + 1)

    classify(root)
    place([root], 0)
    return " ".join(lines), line_of


class _Tree:
    """An outline read back: tag, path, children and kind of subtree of every line."""

    def __init__(self, text: str):
        found = [re.match(r"(\d+)(.*)", line, re.S).groups() for line in text.split(" ")]
        self.tags = [tag for _, tag in found]
        self.children: list[list[int]] = [[] for _ in found]
        self.paths: list[str] = []
        above: list[int] = []
        for line, (depth, tag) in enumerate(found):
            del above[int(depth):]
            self.paths.append(f"{self.paths[above[-1]]}/{tag}" if above else tag)
            if above:
                self.children[above[-1]].append(line)
            above.append(line)
        kinds: dict[tuple, int] = {}
        self.kinds = [0] * len(found)
        for line in reversed(range(len(found))):
            key = (self.tags[line], *(self.kinds[c] for c in self.children[line]))
            self.kinds[line] = kinds.setdefault(key, len(kinds))


class _Matching:
    """The largest matching of two trees that keeps tags, parents and the order of siblings."""

    def __init__(self, page: _Tree, wrapper: _Tree):
        self.page, self.wrapper = page, wrapper
        self.sizes: dict[tuple[int, int], int] = {}
        self.partner = [-1] * len(page.tags)
        self._pair(0, 0)

    def _size(self, line: int, other: int) -> int:
        """The number of pairs in the best matching of two subtrees."""
        if self.page.tags[line] != self.wrapper.tags[other]:
            return 0
        key = (self.page.kinds[line], other)
        if key not in self.sizes:
            for best in self._best(line, other):
                pass
            self.sizes[key] = 1 + int(best[-1])
        return self.sizes[key]

    def _best(self, line: int, other: int) -> Iterator[np.ndarray]:
        """For no child of ``line``, the first, the first two and so on: pairs with the first children of ``other``."""
        others, sizes = self.wrapper.children[other], {}
        best = np.zeros(len(others) + 1, np.int32)
        yield best
        for child in self.page.children[line] if others else ():
            kind = self.page.kinds[child]
            if kind not in sizes:
                sizes[kind] = np.array([self._size(child, o) for o in others], np.int32)
            best = np.maximum.accumulate(np.maximum(best, np.append(0, best[:-1] + sizes[kind])))
            yield best

    def _pair(self, line: int, other: int) -> None:
        self.partner[line] = other
        best = list(self._best(line, other))
        i, j = len(best) - 1, len(best[0]) - 1
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                self._pair(self.page.children[line][i], self.wrapper.children[other][j])


@lru_cache(maxsize=256)
def slots(page: str, wrapper: str) -> list[str]:
    """A name for the place of every line of a page's outline.

    Lines with a partner in the wrapper bear its number, others their own path.
    """
    tree = _Tree(page)
    return [path if other < 0 else str(other)
            for path, other in zip(tree.paths, _Matching(tree, _Tree(wrapper)).partner)]
