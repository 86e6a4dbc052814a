"""Maximal periodic runs of words inside a document: stuttering text, looped lines, repeated blocks.

A suffix automaton of the words is built, and its suffix links form a tree in which the path from
a prefix to the root holds all suffixes of that prefix. A link-cut tree keeps, for every piece of
such a path, where its strings last ended. Appending a word accesses the path of the new prefix and
recolours it piece by piece: a piece whose longest string has ``n`` words and last ended ``d`` words
earlier, ``d <= n``, shows ``n + d`` words of period ``d`` that end here. For strings at least as long
as a run's smallest period, the last end is exactly one period back, so every run is met at its own
start and followed to its own end.

In a run of ``min_length`` words or more, all words stand in half as long word sequences that the run
repeats. Stretches without such repeats are left out before the automaton is built.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import map_columns

MIXER = 0x9E3779B97F4A7C15


def _suffix_tree(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's link and longest length of each state, and the state of each prefix."""
    link, length, step, prefixes, last = [-1], [0], [{}], [], 0
    for word in words:
        state, at = len(link), last
        link.append(0)
        length.append(length[last] + 1)
        step.append({})
        while at >= 0 and word not in step[at]:
            step[at][word] = state
            at = link[at]
        if at >= 0:
            old = step[at][word]
            if length[old] > length[at] + 1:
                copy = len(link)
                link.append(link[old])
                length.append(length[at] + 1)
                step.append(step[old].copy())
                link[old] = copy
                while at >= 0 and step[at].get(word) == old:
                    step[at][word] = copy
                    at = link[at]
                old = copy
            link[state] = old
        prefixes.append(state)
        last = state
    return link, length, prefixes


class _Paths:
    """A link-cut tree over suffix links. Each preferred path is a splay tree with one last end."""

    def __init__(self, link: list[int], length: list[int]):
        self.up, self.length = link, length
        self.upper, self.lower = [0] * len(link), [0] * len(link)  # state 0, the empty string, stands for none
        self.ended = [-1] * len(link)  # valid at the top of a splay tree

    def _raise(self, node: int) -> None:
        """Splay ``node`` to the top of its tree, with the tree's last end."""
        up, upper, lower = self.up, self.upper, self.lower

        def rotate(child: int, parent: int) -> None:
            above = up[parent]
            if upper[parent] == child:
                moved = upper[parent] = lower[child]
                lower[child] = parent
            else:
                moved = lower[parent] = upper[child]
                upper[child] = parent
            if moved:
                up[moved] = parent
            if upper[above] == parent:
                upper[above] = child
            elif lower[above] == parent:
                lower[above] = child
            up[parent], up[child] = child, above

        while (parent := up[node]) and (upper[parent] == node or lower[parent] == node):
            above, top = up[parent], parent
            if above and (upper[above] == parent or lower[above] == parent):
                straight, top = (upper[above] == parent) == (upper[parent] == node), above
                rotate(*((parent, above) if straight else (node, parent)))
            self.ended[node] = self.ended[top]
            rotate(node, up[node])

    def append(self, node: int, end: int):
        """Recolour the path of a prefix; yields each piece's last end and longest length."""
        ended, lower, below = self.ended, self.lower, 0
        while node:
            self._raise(node)
            last = ended[node]
            if lower[node]:
                ended[lower[node]] = last
            lower[node] = below
            if last >= 0:
                yield last, self.length[node]
            below, node = node, self.up[node]
        ended[below] = end


def find_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """All maximal runs as (start, length, period), by start and period.

    A run has a smallest period ``q``, at least ``max(min_length, 2 * q)`` words, and no
    neighbouring word that continues the period.
    """
    link, length, prefixes = _suffix_tree(words)
    paths, ends = _Paths(link, length), {}
    for end, node in enumerate(prefixes):
        for last, longest in paths.append(node, end):
            period = end - last
            if period <= longest and period + longest >= min_length:
                ends[end + 1 - period - longest, period] = end
    return sorted((start, end + 1 - start, period) for (start, period), end in ends.items())


def repeating_stretches(hashes: np.ndarray, min_length: int) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which no run of ``min_length`` words has a word."""
    size = (min_length + 1) // 2
    if len(hashes) < min_length:
        return []
    grams = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        grams = grams * np.uint64(MIXER) + hashes[i : i + len(grams)]
    at, stretch = np.arange(len(grams)), np.zeros(len(grams), np.uint64)
    while len(at):
        codes = grams[at] ^ (stretch * np.uint64(MIXER))
        order = np.argsort(codes, kind="stable")
        same = codes[order[1:]] == codes[order[:-1]]
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        if repeated.all() and stretch[-1]:
            break
        at = at[repeated]
        # A new stretch begins where the sequences that repeat leave a gap.
        stretch = np.cumsum(np.diff(at, prepend=-size - 1) > size).astype(np.uint64)
    if not len(at):
        return []
    first = np.flatnonzero(np.diff(stretch, prepend=0))
    last = np.append(first[1:], len(at)) - 1
    return [(a, b) for a, b in zip(at[first].tolist(), (at[last] + size).tolist()) if b - a >= min_length]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """Periodic runs of every text, and the text with one period of each run kept.

    Words are runs without ASCII white space, numbered from 0. Returns one row per input row, also
    for repeated rows: ``doc_id``, ``runs`` (array of ``start``, ``length``, ``period``, by start and
    period) and ``collapsed_text``: the words outside runs and in the first period of a run, joined
    by one space; a word that another run repeats goes. Null, empty and blank texts have no runs
    and an empty collapsed text. Other columns are ignored, whatever their names.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words")

    def collapse(ids, texts):
        for doc, text in zip(ids, texts):
            words = text.encode().split() if text else []
            hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
            runs = [(start + at, length, period) for start, end in repeating_stretches(hashes, min_length) for at, length, period in find_runs(words[start:end], min_length)]
            if runs:
                steps = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    steps[start + period] += 1
                    steps[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
            yield doc, [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words).decode()

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_columns(columns, collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
