"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A sequence of pieces is the BPE encoding of its text exactly if every two neighbours are: merging
the text of the pair yields the pair again. Encoding is therefore a best path with weight 0 for
neighbours that fit and minus infinity for others, and such paths combine in the max-plus algebra.
A giant text is cut anywhere into chunks. Each chunk yields a matrix from the pieces that may lie
over its left edge to those that may lie over its right edge. Neighbouring matrices are combined, group
by group, until one is left; back from there the piece at every edge is fixed, and then each chunk is
encoded on its own between them.
"""

from __future__ import annotations

import re
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import map_columns, stored

SPACE = "▁"
_WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


class PieceLattice:
    """Which BPE pieces may stand next to each other in a text whose spaces are ``▁``."""

    def __init__(self, tokenizer: sentencepiece.SentencePieceProcessor):
        size = tokenizer.get_piece_size()
        special = lambda i: tokenizer.is_control(i) or tokenizer.is_byte(i) or tokenizer.is_unknown(i) or tokenizer.is_unused(i)
        self.ids = {tokenizer.id_to_piece(i): i for i in range(size) if not special(i)}
        self.score = {piece: tokenizer.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [tokenizer.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = tokenizer.unk_id()
        self.fallback = tokenizer.is_byte(self.bytes[0])
        self.longest = max(map(len, self.ids))
        self.words_apart = not any(_WORD_START.search(p) for p in self.ids)
        self._fits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """BPE by definition: merge the neighbours with the best score, the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.score.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == float("-inf"):
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def fits(self, a: str, b: str) -> bool:
        if (a, b) not in self._fits:
            if len(self._fits) > 100_000:
                self._fits.clear()
            self._fits[a, b] = self.merge(a + b) == [a, b]
        return self._fits[a, b]

    def starting(self, text: str, at: int) -> list[int]:
        """Ends of the pieces that start at ``at``; a character outside all pieces stands alone."""
        return [e for e in range(at + 1, min(len(text), at + self.longest) + 1) if e == at + 1 or text[at:e] in self.ids]

    def over(self, text: str, edge: int) -> list[tuple[int, int]]:
        """Pieces (start, end) that hold the character before ``edge``."""
        return [(s, e) for s in range(max(0, edge - self.longest), edge) for e in self.starting(text, s) if e >= edge]

    def paths(self, text: str, first: tuple[int, int] | None, start: int, edge: int) -> dict[tuple[int, int], tuple]:
        """All pieces over ``edge`` that a fitting path reaches from ``first`` (None: from ``start``), with the path."""
        if first and first[1] >= edge:
            return {first: (first, None)}
        reached = {first[1] if first else start: [(first, None)]}
        done = {}
        for at in range(first[1] if first else start, edge):
            for path in reached.pop(at, ()):
                last = path[0]
                for end in self.starting(text, at):
                    if last is None or self.fits(text[last[0] : last[1]], text[at:end]):
                        if end >= edge:
                            done[at, end] = ((at, end), path)
                        else:
                            reached.setdefault(end, []).append(((at, end), path))
        return done

    def encode(self, pieces: list[str]) -> list[int]:
        out = []
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.fallback:
                out += [self.bytes[b] for b in piece.encode()]
            else:
                out.append(self.unknown)
        return out


@lru_cache(maxsize=2)
def tokenizer_of(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a serialised model, made once in each Python worker."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def lattice_of(model: bytes) -> PieceLattice:
    return PieceLattice(tokenizer_of(model))


def _unrolled(path: tuple | None) -> list[tuple[int, int]]:
    out = []
    while path and path[0]:
        out.append(path[0])
        path = path[1]
    return out[::-1]


def transfer(lattice: PieceLattice, text: str, left: int, right: int, first: bool) -> list[tuple[int, int, int, int]]:
    """The entries of a chunk's matrix that are not minus infinity: (start, end) over each edge.

    Where words never share a piece, everything between the first and the last word start of the
    chunk is the same for all entries, so only the two ends are searched.
    """
    starts = [m.start() for m in _WORD_START.finditer(text, left, right)] if lattice.words_apart else []
    starts = [s for s in starts if left < s < right]
    entries = [None] if first else lattice.over(text, left)
    if not starts:
        return [(*(a or (-1, -1)), *b) for a in entries for b in lattice.paths(text, a, left, right)]
    into = [a for a in entries if a is None or any(e == starts[0] for _, e in lattice.paths(text, a, left, starts[0]))]
    return [(*(a or (-1, -1)), *b) for a in into for b in lattice.paths(text, None, starts[-1], right)]


def product(matrices: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int, int, int]]:
    """The matrix of neighbouring chunks taken as one: what leads from the first left edge over the last right one."""
    found = {(m[:2], m[2:]) for m in matrices[0]}
    for matrix in matrices[1:]:
        after = {}
        for m in matrix:
            after.setdefault(m[:2], []).append(m[2:])
        found = {(left, right) for left, middle in found for right in after.get(middle, ())}
    return sorted(left + right for left, right in found)


def edges(matrices: list[list[tuple[int, int, int, int]]], entry: tuple[int, int] = (-1, -1), exit_: tuple[int, int] | None = None) -> list[tuple[int, int]]:
    """The piece over the right edge of each of several neighbouring chunks, from their matrices.

    Offsets are relative to the edge. The states reachable from ``entry`` are carried forward, and the one path
    to ``exit_`` is followed back; by default the chunks are a whole text, and the last piece ends with it.
    """
    reach, states = [], {entry}
    for matrix in matrices:
        back = {(c, d): (a, b) for a, b, c, d in matrix if (a, b) in states}
        states = set(back)
        reach.append(back)
    state = exit_ or next(s for s in states if s[1] == 0)
    out = []
    for back in reversed(reach):
        out.append(state)
        state = back[state]
    return out[::-1]


def _matrix(flat: list[int]) -> list[tuple[int, int, int, int]]:
    return [tuple(flat[i : i + 4]) for i in range(0, len(flat), 4)]


def _chunk_edges(found: DataFrame, chunks: int, fan_in: int) -> DataFrame:
    """``row``, ``place``, ``entry``, ``exit``: the pieces over both edges of every chunk.

    ``found`` has the matrix of each chunk. Up to ``fan_in`` neighbours are combined into one matrix,
    and these again, until one group is left of each text; then the edges inside each group are fixed from
    the top down. No task ever holds more than ``fan_in`` matrices of a text. ``chunks`` is the most that a text has.
    """
    def combine(rows, groups, parts):
        for row, group, part in zip(rows, groups, parts):
            yield row, group, [x for m in product([_matrix(p["matrix"]) for p in part]) for x in m]

    def scan(rows, parts, entries, exits):
        for row, part, entry, exit_ in zip(rows, parts, entries, exits):
            after = edges([_matrix(p["matrix"]) for p in part], tuple(entry or (-1, -1)), tuple(exit_) if exit_ else None)
            for p, left, right in zip(part, [entry, *after], after):
                yield row, p["place"], list(left or ()), list(right)

    levels = []
    while True:
        parts = F.array_sort(F.collect_list(F.struct("place", "matrix"))).alias("parts")
        levels.append(stored(found.groupBy("row", F.floor(F.col("place") / fan_in).cast("int").alias("group")).agg(parts), "giant-matrices"))
        chunks = -(-chunks // fan_in)
        if chunks <= 1:
            break
        found = map_columns(levels[-1].select("row", "group", "parts"), combine, "row long, place int, matrix array<int>")
    nothing = F.array().cast("array<int>")
    known = levels.pop().withColumns({"entry": nothing, "exit": nothing})
    while True:
        ends = stored(map_columns(known.select("row", "parts", "entry", "exit"), scan, "row long, place int, entry array<int>, exit array<int>"), "giant-edges")
        if not levels:
            return ends
        known = levels.pop().join(ends.withColumnRenamed("place", "group"), ["row", "group"])


def _chunk(tokenizer, lattice, text: str, left: int, right: int, entry: tuple[int, int] | None, exit_: tuple[int, int]) -> list[int]:
    """Ids of the pieces after ``entry`` up to and with ``exit_``."""
    if entry == exit_:
        return []
    starts = [s for s in (m.start() for m in _WORD_START.finditer(text, left, right)) if left < s < right] if lattice.words_apart else []
    if not starts:
        spans = _unrolled(lattice.paths(text, entry, left, right)[exit_])[1 if entry else 0 :]
        return lattice.encode([text[a:b] for a, b in spans])
    head = next(p for (_, e), p in lattice.paths(text, entry, left, starts[0]).items() if e == starts[0])
    tail = lattice.paths(text, None, starts[-1], right)[exit_]
    # The tokenizer puts the first space back itself.
    middle = tokenizer.encode(text[starts[0] + 1 : starts[-1]].replace(SPACE, " "), num_threads=1) if starts[-1] > starts[0] else []
    spell = lambda path, skip: lattice.encode([text[a:b] for a, b in _unrolled(path)[skip:]])
    return spell(head, 1 if entry else 0) + middle + spell(tail, 0)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 32_768, fan_in: int = 32) -> DataFrame:
    """``doc_id`` and ``ids`` (array of piece ids) for every row, as the library encodes the whole text.

    ``model_file`` is a SentencePiece BPE model that leaves texts as they are but for a space put
    in front. Texts of more than ``chunk_chars`` characters are cut into chunks that long and
    encoded in parallel; their matrices are combined ``fan_in`` at a time. A null text has null ids, an empty one none.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    def whole(ids, texts):
        encode = tokenizer_of(shared.value).encode
        for at in range(0, len(ids), 64):
            part = texts[at : at + 64]
            for doc, text, found in zip(ids[at : at + 64], part, encode([t or "" for t in part], num_threads=1)):
                yield doc, None if text is None else found

    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = map_columns(docs.where(~giant), whole, f"doc_id {kind}, ids array<int>")

    reach = lattice_of(model).longest
    long_ = stored(docs.where(giant).select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("text")), "giant-texts")
    # A chunk comes with as much text on either side as a piece may take.
    chunks = long_.select("row", "doc_id", F.length("text").alias("n"), "text", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))).alias("left"))
    low = F.greatest(F.col("left") - reach, F.lit(0))
    chunks = stored(chunks.select("row", "doc_id", "left", (F.col("left") - low).alias("skip"), F.least(F.lit(chunk_chars), F.col("n") - F.col("left")).alias("size"),
                                  F.substring("text", low + 1, F.col("left") - low + chunk_chars + reach).alias("text")), "giant-chunks")

    def matrices(rows, lefts, skips, sizes, texts):
        lattice = lattice_of(shared.value)
        for row, left, skip, size, text in zip(rows, lefts, skips, sizes, texts):
            a, b = skip, skip + size
            yield row, left // chunk_chars, [x for s, e, u, v in transfer(lattice, text, a, b, left == 0) for x in ((s - a, e - a) if left else (-1, -1)) + (u - b, v - b)]

    found = map_columns(chunks.select("row", "left", "skip", "size", "text"), matrices, "row long, place int, matrix array<int>")
    most = chunks.agg(F.max("left")).first()[0]
    ends = _chunk_edges(found, (most or 0) // chunk_chars + 1, fan_in).withColumn("left", F.col("place") * chunk_chars).drop("place")

    def trace(rows, docs, lefts, skips, sizes, texts, entries, exits):
        tokenizer, lattice = tokenizer_of(shared.value), lattice_of(shared.value)
        for row, doc, left, a, size, text, entry, exit_ in zip(rows, docs, lefts, skips, sizes, texts, entries, exits):
            b = a + size
            yield row, doc, left, _chunk(tokenizer, lattice, text, a, b, (entry[0] + a, entry[1] + a) if entry else None, (exit_[0] + b, exit_[1] + b))

    traced = map_columns(chunks.join(ends, ["row", "left"]).select("row", "doc_id", "left", "skip", "size", "text", "entry", "exit"), trace, f"row long, doc_id {kind}, left int, ids array<int>")
    joined = traced.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("left", "ids"))).alias("parts"))
    # Stored, so that a task that goes on to decode needs one Python worker at a time, not two.
    return stored(short.unionByName(joined.select("doc_id", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids"))), "piece-ids")


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id``, ``ids`` and ``text`` for every row of piece ids; the text is what was encoded.

    Only the character ``▁``, which stands for a space in pieces, comes back as a space. Null ids
    give a null text.
    """
    with open(model_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(docs, parts):
        tokenizer = tokenizer_of(shared.value)
        for doc, ids in zip(docs, parts):
            yield doc, ids, None if ids is None else tokenizer.decode(ids)

    return map_columns(encoded.select(F.col(id_col).alias("doc_id"), ids_col), decode, f"doc_id {encoded.schema[id_col].dataType.simpleString()}, ids array<int>, text string")
