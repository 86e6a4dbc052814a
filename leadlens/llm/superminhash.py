"""Near-duplicate groups by word-set similarity, found with SuperMinHash signatures.

Every shingle ranks the slots of the signature by a random permutation of its own, and a slot keeps
the smallest rank (plus a random fraction) that any shingle gives it. As one shingle never gives two
slots the same rank, slots vary less together than independent ones, and once every slot holds a
rank below the current one, the remaining ranks cannot change anything and are never drawn.

Bands of slots are the join keys. Texts with a common band are compared on their full shingle sets,
within blocks of bounded size, and each block returns links that span its groups, not all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.components import components
from leadlens.llm.tables import map_columns, stored

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
GOLDEN = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64, a public random number generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``size``-word shingles; of all words if there are fewer."""
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mix(out * np.uint64(GOLDEN) + hashes[i : i + len(out)])
    return np.unique(out)


def _name(found: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` values (rank and fraction in one number) for each non-empty set."""
    best = np.full(len(sets) * slots, np.iinfo(np.uint64).max, np.uint64)
    owner, seed = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    swaps: list[np.ndarray] = []  # the place each earlier rank was swapped with, per shingle
    for rank in range(slots):
        drawn = _mix(seed + np.uint64((rank + 1) * GOLDEN % (1 << 64)))
        place = (rank + ((drawn >> np.uint64(32)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)).astype(np.int32)
        slot = place
        for earlier in range(rank - 1, -1, -1):  # what the earlier swaps have put there
            slot = np.where(swaps[earlier] == slot, np.int32(earlier), slot)
        np.minimum.at(best, owner * slots + slot, np.uint64(rank << 32) | (drawn & np.uint64(0xFFFFFFFF)))
        open_ = best.reshape(-1, slots).max(1) >= np.uint64((rank + 1) << 32)
        if not open_.any():
            break
        go_on = open_[owner]
        owner, seed, swaps = owner[go_on], seed[go_on], [s[go_on] for s in [*swaps, place]]
    return best.reshape(-1, slots)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (first, member) that connect all sets similar by ``percent`` or more, directly or in steps."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column) > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # counts stay exact far beyond any slice of columns
    total = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        part = np.zeros((len(sets), min(4096, int(shared.sum()) - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        np.matmul(part, part.T, out=common)
        total += common.astype(np.int64)
    near = 100 * total >= percent * (sizes[:, None] + sizes[None] - total)
    np.fill_diagonal(near, True)
    group = np.arange(len(sets))
    while True:
        smaller = np.where(near, group[None], len(sets)).min(1)
        smaller = smaller[smaller]
        if (smaller == group).all():
            return [(int(g), i) for i, g in enumerate(group.tolist()) if g != i]
        group = smaller


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 2, percent: int = 80, bands: int = 32, band_slots: int = 6, block: int = 512, block_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    A text's set holds its distinct ``shingle``-word sequences, A-Z in lower case; fewer words form
    one sequence. Texts link if the sets' intersection has ``percent`` of their union or more, and
    ``component_id`` is the smallest id reachable over links. With the default bands a pair exactly
    at 80 % is overlooked once in 17,000 times, one at 85 % once in four million. Texts without words
    (null, empty, blank) link with nothing and keep their own id. Ids are integers; a row without
    one gets the group of its text, null if no row of the group has an id. Repeated rows stay. Other
    columns are ignored, whatever their names.

    Texts that share a band are dealt into blocks of about ``block`` texts and ``block_shingles``
    shingles, and each pair of blocks is compared on its own, so no task holds a whole hot group.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("source", F.coalesce("doc_id", F.xxhash64("text")))  # leads back to the text

    def sign(ids, texts, sources):
        sets = [shingle_set(t, shingle) for t in texts]
        start = 0
        while start < len(sets):  # a bounded number of shingles at a time
            end, held = start, 0
            while end < len(sets) and (end == start or held + len(sets[end]) <= 500_000):
                held, end = held + len(sets[end]), end + 1
            full = [i for i in range(start, end) if len(sets[i])]
            keys = np.zeros((len(full), bands), np.uint64)
            if full:
                slots = signatures([sets[i] for i in full], bands * band_slots).reshape(len(full), bands, band_slots)
                keys += np.arange(bands, dtype=np.uint64)
                for i in range(band_slots):
                    keys = _mix(keys * np.uint64(GOLDEN) + slots[:, :, i])
            keyed = dict(zip(full, keys.view(np.int64)))
            for i in range(start, end):
                yield ids[i], sources[i], len(sets[i]), _name(sets[i]) if i in keyed else None, keyed.get(i)
            start = end

    rows = stored(map_columns(docs, sign, "doc_id long, source long, n_shingles long, node binary, bands array<long>"), "signatures")
    # Equal sets are one node; from here on copies cost nothing.
    keyed = stored(rows.where("node is not null").select("node", "n_shingles", F.explode("bands").alias("band")).distinct(), "bands")
    groups = keyed.groupBy("band").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("size"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("sum")).where("members > 1")
    # Bands shared by the same texts lead to the same comparisons: one of them is enough.
    groups = groups.groupBy("members", "size", "first", "sum").agg(F.min("band").alias("band"))
    blocks = F.greatest(F.ceil(F.col("members") / block), F.ceil(F.col("size") / block_shingles)).cast("int")
    groups = stored(groups.select("band", blocks.alias("blocks")), "band-groups")
    members = stored(keyed.join(groups, "band").select("band", "blocks", "node"), "band-members")
    wanted = members.select("node").distinct()
    sources = rows.where("node is not null").groupBy("node").agg(F.min("source").alias("source")).join(wanted, "node")

    def hashed(nodes, texts):
        for node, text in zip(nodes, texts):
            found = shingle_set(text, shingle)
            if _name(found) == node:  # an id may stand for several texts
                yield node, found.view(np.int64)

    sets = map_columns(docs.join(sources, "source").select("node", "text"), hashed, "node binary, hashes array<long>").dropDuplicates(["node"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node").join(sets, "node")
        .select("band", "i", "j", "node", "hashes").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    )

    def compare(batches):
        import pyarrow as pa

        def links(nodes, sets):
            pairs = spanning_links(sets, percent) if len(sets) > 1 else []
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array([nodes[p[side]] for p in pairs], pa.binary()) for side in (0, 1)], ["a", "b"])

        open_, nodes, sets = None, [], []  # a group may go on in the next batch
        for batch in batches:
            ids = list(zip(*(batch.column(c).to_pylist() for c in range(3))))
            offsets, values = batch.column(4).offsets.to_numpy(), batch.column(4).values.to_numpy().view(np.uint64)
            for at, (group, node) in enumerate(zip(ids, batch.column(3).to_pylist())):
                if group != open_:
                    yield from links(nodes, sets)
                    open_, nodes, sets = group, [], []
                nodes.append(node)
                sets.append(values[offsets[at] : offsets[at + 1]].copy())
        yield from links(nodes, sets)

    roots = components(dealt.mapInArrow(compare, "a binary, b binary")).withColumnRenamed("root", "group")
    firsts = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    labelled = stored(firsts.join(roots, "node", "left").withColumn("group", F.coalesce("group", "node")), "similar-groups")
    smallest = stored(labelled.groupBy("group").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    nodes = stored(labelled.join(smallest, "group").select("node", "component_id"), "similar-nodes")
    return rows.join(nodes, "node", "left").select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
