"""Finding and cutting passages of evaluation benchmarks in training documents.

A generalised suffix automaton over the normalised test items streams the words of each document
and tracks the longest run that also stands in an item. The automaton is built in each
task from the items' text, which is broadcast after its size has been checked.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import map_columns

# Words are digits, letters (A-Z as a-z) and anything beyond ASCII; all else separates them.
_FOLD = bytes(c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")


def benchmark_words(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


class ItemAutomaton:
    """Suffix automaton of several word sequences; finds runs of ``window`` item words."""

    def __init__(self, items: list[tuple], window: int):
        self.window, self.next, self.link, self.length = window, [{}], [-1], [0]
        sequences = [(item, benchmark_words(text)) for item, text in items]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: list[set | None] = [None] * len(self.next)  # by the state of a whole window
        self.short: list[int] = [0] * len(self.next)  # words of an item too short for a window
        for item, words in sequences:
            state = 0
            for end, word in enumerate(words, 1):
                state = self.next[state][word]
                if end == len(words) < window:
                    self._add(state, item)
                    self.short[state] = end
                elif end >= window:
                    state = self._cut(state)
                    self._add(state, item)
        # Nearest state on the way up, itself included, that ends a short item.
        self.up = [0] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.up[s] = s if self.short[s] else self.up[self.link[s]]

    def _add(self, state: int, item) -> None:
        self.items[state] = (self.items[state] or set()) | {item}

    def _cut(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _state(self, length: int, link: int, edges: dict) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state after ``before`` and ``word`` that holds no longer runs; cloned if need be."""
        after = self.next[before][word]
        if self.length[after] == self.length[before] + 1:
            return after
        clone = self._state(self.length[before] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = clone
        while before >= 0 and self.next[before].get(word) == after:
            self.next[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged [start, end) runs of words inside item windows, and the items they come from."""
        follow, link, length, up, window = self.next, self.link, self.length, self.up, self.window
        state = size = 0
        spans, items = [], set()
        for end, word in enumerate(words, 1):
            after = follow[state].get(word)
            while after is None and state:
                state = link[state]
                size = length[state]
                after = follow[state].get(word)
            if after is None:
                continue
            state, size = after, size + 1
            found = []
            if size >= window:
                cut = self._cut(state)
                found.append((window, cut))
            short = up[state]
            while short:
                if self.short[short] <= size:
                    found.append((self.short[short], short))
                short = up[link[short]]
            for n, at in found:
                items |= self.items[at]
                start = end - n
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        return spans, items


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = 13, one_in: int = 20, max_item_bytes: int = 16 << 20,
) -> DataFrame:
    """Judge every document against all test items.

    A window is ``window`` consecutive words of an item; an item of fewer words, but not none, is
    one window. Returns per row ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``item_ids`` (items with occurring windows, as sorted strings), ``contaminated``
    (some word is hit, and at least one word in ``one_in``) and ``clean_text``: the text without the
    hit passages, also where they are few, and without windows that the words around a cut would
    form. Null texts have no words and stay null; items without an id or words are ignored. Repeated rows are judged alike.

    The items go to every worker, where their automaton takes about a hundred times their text. That
    may be ``max_item_bytes`` at most; a larger set raises an error and can be judged in several calls.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("item is not null and text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > max_item_bytes:
        raise ValueError(f"The test items hold {size} bytes of text; at most {max_item_bytes} can go to every worker. Split them over several calls.")
    shared = docs.sparkSession.sparkContext.broadcast(sorted(map(tuple, items.collect())))
    built: list[ItemAutomaton] = []

    def judge(ids, texts):
        if not built:
            built.append(ItemAutomaton(shared.value, window))
        for doc, text in zip(ids, texts):
            words = benchmark_words(text)
            spans, found = built[0].matches(words)
            hit = sum(end - start for start, end in spans)
            bad = hit > 0 and hit * one_in >= len(words)
            clean = text
            while spans:
                clean = _without(clean, spans)
                spans, _ = built[0].matches(benchmark_words(clean))
            yield doc, len(words), hit, sorted(found), bad, clean

    return map_columns(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")), judge,
        f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_hit long, item_ids array<string>, contaminated boolean, clean_text string",
    )


def _without(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans``; folding keeps each byte's place."""
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw.translate(_FOLD))]
    out, at = [], 0
    for start, end in spans:
        out.append(raw[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*out, raw[at:]]).decode()
