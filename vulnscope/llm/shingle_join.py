"""Documents linked by the Jaccard similarity of their word shingles.

Sets are put in one order, rare tokens first.  Similar sets differ in few
tokens, so they agree somewhere in a short prefix.  A rare token of the prefix is
an index entry by itself.  More frequent ones (shared passages, common phrases)
are entries only in pairs, and the prefix is extended until it holds enough of
them that similar sets still have an entry in common.

Documents that share an entry form clusters.  Within a cluster the sets
themselves are compared, so the result is exact but for collisions of 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vulnscope.llm.components import components
from vulnscope.sources.staging import materialize

#: Cells in which shingles are counted to tell rare ones, and how they travel.
CELLS, CELL_BLOCKS = 2**20, 64
#: The highest count of a cell whose tokens are indexed singly.
RARE = 4
#: Documents of one cluster that a task compares at once with as many others.
DOCS_PER_BLOCK = 256
#: Index entries that a task packs at once, and about as many as a share of the index holds.
ENTRIES_PER_STEP, ENTRIES_PER_SHARE = 2_000_000, 500_000
#: Columns that agree only for equal sets.
SAME_SET = ("n_shingles", "first", "second")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words in ``text``.

    A to Z are lower-cased; words are divided by space and ``\\t`` to ``\\r``.  A
    text with fewer words is one shingle, one without words has none.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    shingles = np.full(len(hashes) - size + 1, size, np.uint64)
    for at in range(size):
        shingles = mix(shingles * MULTIPLIER + hashes[at : at + len(shingles)])
    return np.unique(shingles)


class PrefixIndex:
    """Index entries such that sets with ``percent`` similarity (from 50) share one.

    ``counts`` has the number of tokens in each cell.  Frequent tokens are dealt to
    groups by hash, and pairs are formed within a group.  A set may miss up to
    ``missing`` of its tokens in a similar one.  Each missing token takes away one
    single entry or makes one group a token smaller, and a group with two tokens
    left has a pair, so ``missing + 1`` singles and further group members suffice.
    """

    def __init__(self, percent: int, counts: np.ndarray):
        self.percent, self.counts = percent, counts

    def entries(self, tokens: np.ndarray) -> np.ndarray:
        """Hashes of the tokens and token pairs that stand for the set."""
        counts = self.counts[(tokens % np.uint64(CELLS)).astype(np.int64)]
        order = np.lexsort((tokens, counts))
        tokens, frequent = tokens[order], np.flatnonzero(counts[order] > RARE)
        missing = len(tokens) * (100 - self.percent) // 100
        # The number of groups goes by the size class; a similar set is in the same or the next one.
        own, largest = len(tokens).bit_length(), len(tokens) * 100 // self.percent
        found = []
        for size_class in range(own, largest.bit_length() + 1):
            n_groups = np.uint64(max(1, 2**size_class * 3 * (100 - self.percent) // 200))
            group = ((mix(tokens[frequent] * MULTIPLIER) >> np.uint64(32)) * n_groups) >> np.uint64(32)
            counted = np.ones(len(tokens), np.int64)
            counted[frequent[np.unique(group, return_index=True)[1]]] = 0
            end = int(np.searchsorted(np.cumsum(counted), missing + 1)) + 1
            if end > len(tokens):  # too few pairs: two such sets meet in a prefix of single tokens
                found.append(mix(tokens[: missing + 1] + np.uint64(size_class)))
            found.append(np.delete(tokens[:end], frequent[frequent < end]))
            found.append(self._pairs(tokens[frequent[frequent < end]], group[frequent < end], size_class))
        return np.unique(np.concatenate(found))

    @staticmethod
    def _pairs(tokens: np.ndarray, group: np.ndarray, size_class: int) -> np.ndarray:
        """A hash of every two tokens of the same group."""
        order = np.lexsort((tokens, group))
        tokens, group, pairs = tokens[order], group[order], [tokens[:0]]
        for apart in range(1, len(tokens)):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            pairs.append(mix(mix(tokens[apart:][same] + np.uint64(size_class)) + tokens[:-apart][same]))
        return np.concatenate(pairs)


def _read_sets(docs: DataFrame, words: int) -> DataFrame:
    """The size and a 128-bit fingerprint of each row's shingle set, and how
    often shingles fall into each cell, as ``counts`` per task and ``block``.

    Every document counts.  The table of cells has a fixed size, whatever the input.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *SAME_SET, "block", "counts"]
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            found = np.zeros((3, batch.num_rows), np.uint64)
            for at, text in enumerate(batch.column(1)):
                tokens = shingle_set(text.as_py(), words)
                np.add.at(cells, (tokens % np.uint64(CELLS)).astype(np.int64), 1)
                found[:, at] = len(tokens), tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)
            none = [pa.nulls(batch.num_rows, kind) for kind in (pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.view(np.int64)), *none], names)
        blocks = [pa.array(range(CELL_BLOCKS), pa.int32()), pa.array([x.tobytes() for x in np.split(cells, CELL_BLOCKS)], pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.nulls(CELL_BLOCKS, pa.int64())] * 4 + blocks, names)

    return docs.mapInArrow(read, "doc_id bigint, n_shingles bigint, first bigint, second bigint, block int, counts binary")


def _cell_counts(counted: DataFrame) -> np.ndarray:
    """The number of shingles in each cell."""

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS // CELL_BLOCKS, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    cells = np.zeros((CELL_BLOCKS, CELLS // CELL_BLOCKS), np.int64)
    for row in counted.select("block", "counts").groupBy("block").applyInArrow(add, "block int, counts binary").collect():
        cells[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return cells.ravel()


def _least_holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and ids in order without repeats, and the least id that holds each key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    new = new_key | np.append(True, ids[1:] != ids[:-1])[: len(keys)]
    keys, ids, starts = keys[new], ids[new], np.flatnonzero(new_key[new])
    return keys, ids, np.repeat(ids[starts], np.diff(np.append(starts, len(keys))))


def _candidate_links(docs: DataFrame, index: PrefixIndex, words: int, n_shares: int) -> DataFrame:
    """Links from documents to the least one that shares an index entry.

    Entries travel packed, to one of ``n_shares`` shares of the index each, and
    32 bits tell them apart there: the few that agree by chance are refuted
    later.  A task sends an entry once, however many of its documents hold it;
    these are tied to the least of them by an entry of their own.
    """
    index, shares = docs.sparkSession.sparkContext.broadcast(index), np.uint64(n_shares)

    def packed(ids: list[int], entries: list[np.ndarray]) -> pa.RecordBatch:
        keys, holders, least = _least_holders(np.concatenate(entries), np.repeat(np.array(ids, np.int64), [len(e) for e in entries]))
        tied = holders != least
        ties = mix(least[tied].view(np.uint64) * MULTIPLIER + np.uint64(1))
        keys, holders, _ = _least_holders(
            np.concatenate([keys[~tied], ties, ties]), np.concatenate([holders[~tied], holders[tied], least[tied]])
        )
        share = ((keys >> np.uint64(32)) * shares) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, share[1:] != share[:-1]))
        spans = list(zip(starts, np.append(starts[1:], len(keys))))
        # Equal bytes of the ids side by side compress well.
        return pa.RecordBatch.from_arrays(
            [pa.array(share[starts].astype(np.int64)), pa.array([keys[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
             pa.array([holders[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in spans], pa.binary())],
            ["share", "keys", "ids"],
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, entries, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = shingle_set(text.as_py(), words)
                if len(tokens):
                    ids.append(doc_id)
                    entries.append(index.value.entries(tokens))
                    size += len(entries[-1])
                if size >= ENTRIES_PER_STEP:
                    yield packed(ids, entries)
                    ids, entries, size = [], [], 0
        if ids:
            yield packed(ids, entries)

    def link(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["keys"]])
        ids = [np.frombuffer(x.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for x in table["ids"]]
        _, holders, least = _least_holders(keys, np.concatenate(ids))
        linked = holders != least
        to, ids, _ = _least_holders(least[linked], holders[linked])
        return pa.table([ids, to], ["id", "to"])

    sent = docs.mapInArrow(send, "share bigint, keys binary, ids binary")
    return sent.groupBy("share").applyInArrow(link, "id bigint, to bigint").distinct()


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or not."""
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    tokens, of = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(of, kind="stable")]
    counts = np.bincount(of, minlength=len(tokens))
    starts = np.cumsum(counts) - counts
    for at, own in enumerate(np.split(of, np.cumsum(sizes)[:-1])):
        if not (group != group[at]).any():
            continue
        n = counts[own]
        ends = np.cumsum(n)
        places = np.repeat(starts[own] - ends + n, n) + np.arange(ends[-1])
        common = np.bincount(holders[places], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (sizes + len(own) - common))
        joined = np.isin(group, group[linked])
        group[joined] = group[joined].min()
    return group


def verified_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect just those documents of a cluster that are similar.

    Large clusters are compared block by block.
    """
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / DOCS_PER_BLOCK).cast("int").alias("n_blocks"))
    own, other = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"), F.col("other")
    placed = (
        clusters.join(blocks.hint("merge"), "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(F.col("id").alias("doc_id"), "component", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        texts = table["text"]
        group = linked_sets([shingle_set(texts[at].as_py(), words) for at in order.tolist()], percent)
        return pa.table([ids[ids > ids[group]], ids[group][ids > ids[group]]], ["id", "to"])

    return docs.join(placed.hint("merge"), "doc_id").groupBy("component", "low", "high").applyInArrow(compare, "id bigint, to bigint").distinct()


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` (from 50) in a hundred;
    ``component_id`` is the least ``doc_id`` that links lead to.  Null and empty
    texts have no shingles and no links.  A repeated ``doc_id`` gives a row each
    time.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    read = materialize(_read_sets(docs, words))
    sets = read.where("block is null").select("doc_id", *SAME_SET)
    # Equal sets are one document from here on.
    distinct = materialize(sets.where("n_shingles > 0").groupBy(*SAME_SET).agg(F.min("doc_id").alias("id")))
    n_shares = (distinct.agg(F.sum("n_shingles")).first()[0] or 0) // ENTRIES_PER_SHARE + 1
    # Sides that grow with the input are never broadcast, here and in the joins below.
    firsts = docs.join(distinct.select(F.col("id").alias("doc_id")).hint("shuffle_hash"), "doc_id", "left_semi")
    links = _candidate_links(firsts, PrefixIndex(percent, _cell_counts(read.where("block is not null"))), words, n_shares)
    clusters = components(links)
    linked = components(verified_links(docs, clusters, words, percent))
    classes = distinct.join(linked.hint("merge"), "id", "left").select(*SAME_SET, F.coalesce("component", "id").alias("component_id"))
    return sets.join(classes.hint("merge"), [*SAME_SET], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the least ``doc_id`` of each group of near copies."""
    first = near_copies(docs, words, percent).where("doc_id = component_id").select("doc_id")
    return docs.join(first.hint("merge"), "doc_id", "left_semi")
