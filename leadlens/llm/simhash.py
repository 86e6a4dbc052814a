"""SimHash fingerprints and near-duplicate groups, found with Golay-code keys.

Two 64-bit fingerprints link if they differ in at most four bits. The bits form three segments of
at most 23 bits. The perfect Golay code maps every 23-bit word to codewords; taking all codewords
within four bits of a segment, two segments that differ in at most two bits always share one.
The four errors fall on the segments in one of two ways, so two kinds of keys suffice:

* some segment is free of errors, and one of the others has two at most: the key is the exact
  segment and a codeword of the other;
* two segments have one error each and the third at most two: one half of each of the two is
  exact, and the key is the two halves and a codeword of the third.

Fingerprints with a common key are compared in full, so no other pair is linked.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, permutations, product

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.components import components
from leadlens.llm.tables import map_arrays, map_columns, small, stored

MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the binary Golay code of length 23
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Bitwise majority over the XXH64 (seed 42) of all shingles of lower-cased words; 0 if none."""
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: n - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, (ends[-n:] - 1).tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def _patterns() -> np.ndarray:
    """For each remainder, the error patterns of up to four bits that have it; -1 pads."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for size in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), size)], np.int64)
        for error, rest in zip(errors.tolist(), _remainder(errors).tolist()):
            table[rest, used[rest]] = error
            used[rest] += 1
    return table


def codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the (up to six) codewords within four bits of each 23-bit word; -1 pads."""
    errors = _patterns()[_remainder(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints (uint64), as (row numbers, keys)."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    codes = [codewords(p) for p in parts]
    halves = [(p & 0x7FF, p >> 11) for p in parts]
    rows, found = [], []

    def add(kind: int, exact: np.ndarray, codes: np.ndarray) -> None:
        ok = codes >= 0
        rows.append(np.broadcast_to(np.arange(len(prints))[:, None], codes.shape)[ok])
        found.append((kind << 40 | exact[:, None] << 12 | codes)[ok])

    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        add(kind, parts[i], codes[j])
    for kind, (k, a, b) in enumerate(product(range(3), range(2), range(2)), 6):
        i, j = (s for s in range(3) if s != k)
        add(kind, halves[i][a] << 11 | halves[j][b], codes[k])
    return np.concatenate(rows), np.concatenate(found)


def _clusters(prints: np.ndarray, max_bits: int):
    """Links (root, member) that connect what differs in at most ``max_bits``; one per member at most."""
    left = prints
    while len(left) > 1:
        root, new, left = left[0], left[:1], left[1:]
        while len(new) and len(left):
            near = np.zeros(len(left), bool)
            for part in range(0, len(new), 256):
                near |= (np.bitwise_count(left[:, None] ^ new[None, part : part + 256]) <= max_bits).any(1)
            new, left = left[near], left[~near]
            if len(new):
                yield np.full(len(new), root), new


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) near each other.

    A key that more than ``block`` fingerprints share is split: its members are dealt into blocks,
    and each pair of blocks is compared on its own. A group yields links that span it, not all its
    pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"The keys find fingerprints that differ in 0 to {MAX_BITS} bits, not {max_bits}")

    def spread(values):
        p = np.array(values, np.int64)
        rows, found = keys(p.view(np.uint64))
        yield found, p[rows]

    prints = prints.select("print").distinct()
    # Keys take about a hundred times the room of the fingerprints, so few of those go to a task.
    spread_out = prints.repartition(prints.count() // 20_000 + 1, "print")
    keyed = stored(map_arrays(spread_out, spread, "key long, print long", rows=2048), "fingerprint-keys")
    hot = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > block), "fingerprint-hot-keys")
    blocks = F.coalesce(F.ceil(F.col("n") / block).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    members = (
        keyed.join(small(hot), "key", "left").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
    )
    members = members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")

    def compare(batches):
        import pyarrow as pa

        def links(group):
            pairs = list(_clusters(np.concatenate(group), max_bits))
            if pairs:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        open_, group = None, []  # a group may go on in the next batch
        for batch in batches:
            ids = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in range(3)], 1)
            prints = batch.column(3).to_numpy(zero_copy_only=False).view(np.uint64)
            cuts = [0, *(np.flatnonzero((ids[1:] != ids[:-1]).any(1)) + 1).tolist(), len(ids)]
            # Most keys have one member; only the first and last group can go on in another batch.
            for start, end in [(a, b) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b - a > 1 or n in (0, len(cuts) - 2)]:
                if start == end:
                    continue
                if tuple(ids[start]) != open_:
                    if group:
                        yield from links(group)
                    open_, group = tuple(ids[start]), []
                group.append(prints[start:end])
        if group:
            yield from links(group)

    return members.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ in
    at most ``max_bits`` bits. Null, empty and blank texts have fingerprint zero and link like any
    other; equal fingerprints always link. Ids are integers; a row without one gets the group of
    its fingerprint, null if no row of the group has an id.
    """

    def print_all(ids, texts):
        for doc, text in zip(ids, texts):
            yield doc, int.from_bytes(fingerprint(text, shingle).to_bytes(8, "little"), "little", signed=True)

    rows = stored(map_columns(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")), print_all, "doc_id long, print long"), "fingerprints")
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "print")
    labelled = stored(distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "fingerprint-roots")
    # Stored before it is joined, so that Spark can split a root that many fingerprints share.
    first = stored(labelled.groupBy("root").agg(F.min("first_id").alias("component_id")), "fingerprint-groups")
    groups = stored(labelled.join(first, "root").select("print", "component_id"), "fingerprint-components")
    return rows.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
