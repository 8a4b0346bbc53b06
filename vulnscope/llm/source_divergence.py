"""How far the sources of a corpus differ in their use of words.

The counts of every source form a segment tree over the terms of its language.
Subtrees with the same counts are one node (hash-consing), so the many ranges of
terms that sources do not use, or use alike, are stored once.  Two sources are
compared by walking both trees at the same time.  Pairs of nodes that were met
before are not walked again but counted, and each is priced once.

Terms are dealt to blocks by hash, each with trees of its own; the sums over the
blocks are those over all terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.sources.staging import materialize

#: ASCII letters in lower case; all other ASCII characters divide terms.
TERM_BYTES = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
#: Different terms that a task counts before it sends them.
TERMS_PER_STEP = 1_000_000
#: Leaves of all trees that are compared in one task.
LEAVES_PER_BLOCK = 2**22
SCALE = 1_000_000_000


def _term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``, added up within tasks; a row with a null
    term for every group, with or without terms."""

    def rows_of(counts: dict[tuple[str, str], Counter], holders: dict[tuple[str, str], Counter]) -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for (lang, source), found in counts.items():
            of_group = (list(found), list(found.values()), [holders[lang, source][term] for term in found])
            for column, values in zip(columns, ([lang] * len(found), [source] * len(found), *of_group)):
                column += values
            for column, value in zip(columns, (lang, source, None, 0, 0)):
                column.append(value)
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "count", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = (text.as_py() or "").encode().translate(TERM_BYTES).split()
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > TERMS_PER_STEP:
                yield rows_of(counts, holders)
                counts.clear(), holders.clear()
        yield rows_of(counts, holders)

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = rows.mapInArrow(count, "lang string, source string, term string, count bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: int, total: int) -> int:
    """A smoothed share in units of a ``SCALE``-th; ``total`` includes one for each term."""
    return 1 + SCALE * (count + 1) // total


class SharedTrees:
    """Segment trees over the rows of ``counts`` (a power of two wide), equal subtrees as one node.

    Nodes are numbered per level.  ``leaves`` holds the count behind each number of
    the lowest level; ``levels`` the two children of each node of the levels above
    and the number of nodes below.
    """

    def __init__(self, counts: np.ndarray):
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes, below, self.levels = nodes.reshape(counts.shape), len(self.leaves), []
        while nodes.shape[1] > 1:
            pairs, which = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
            self.levels.append((*np.divmod(pairs, below), below))
            nodes, below = which.reshape(len(counts), -1), len(pairs)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, one: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of leaves in the same place of two trees, and how often each occurs."""
        left, right, times = self.roots[[one]], self.roots[[other]], np.ones(1, np.int64)
        for first, second, below in reversed(self.levels):
            pairs = np.concatenate([children[left] * below + children[right] for children in (first, second)])
            pairs, which = np.unique(pairs, return_inverse=True)
            times = np.bincount(which, np.tile(times, 2)).astype(np.int64)
            left, right = np.divmod(pairs, below)
        return left, right, times


def _block_divergences(table: pa.Table) -> pa.Table:
    """``value`` of each source of a language against each other, over a block's terms.

    Rows without a term name a source and give the total of its shares.
    """
    term, counts = table["term"].combine_chunks().dictionary_encode(), table["count"].to_numpy()
    named = term.is_valid().to_numpy(zero_copy_only=False)
    source = table["source"].combine_chunks().dictionary_encode()
    sources, totals = source.dictionary.to_pylist(), dict(zip(source.indices.to_numpy()[~named].tolist(), counts[~named].tolist()))
    at = term.indices.fill_null(0).to_numpy()[named]
    # Terms that few sources use stand together: their ranges are alike in most trees.
    place = np.argsort(np.argsort(-np.bincount(at, minlength=len(term.dictionary)), kind="stable"))
    leaves = np.full((len(sources), 2 ** max(0, len(place) - 1).bit_length()), -1, np.int64)  # -1: no term
    leaves[:, : len(place)] = 0
    leaves[source.indices.to_numpy()[named], place[at]] = counts[named]

    trees = SharedTrees(leaves)
    shares = [np.array([share(count, totals[at]) if count >= 0 else 1 for count in trees.leaves.tolist()], np.int64) for at in range(len(sources))]
    found = []
    for one in range(len(sources)):
        for other in range(one):
            left, right, times = trees.leaf_pairs(one, other)
            p, q = shares[one][left], shares[other][right]
            apart = (p - q) ** 2
            found.append((sources[one], sources[other], int((apart // q * times).sum())))
            found.append((sources[other], sources[one], int((apart // p * times).sum())))
    lang = table["lang"][0].as_py()
    rows = [{"lang": lang, "source": one, "item": other, "value": value} for one, other, value in found]
    return pa.Table.from_pylist(rows, pa.schema([table.schema.field("lang"), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def source_divergences(docs: DataFrame, least_docs: int = 3, best_terms: int = 200) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    Terms are runs of letters and non-ASCII characters, A to Z lower-cased; a
    language keeps those in ``least_docs`` of its documents.  With ``p`` a term's
    smoothed share in a source and ``q`` that in what it is compared with, the term
    counts ``(p - q)^2 / q``, rounded down.  Rows of ``part`` ``pair`` sum that over all
    terms for every other source (``item``); rows of ``part`` ``term`` list the
    ``best_terms`` terms (``item``) that a source uses more than its language does.
    ``rank`` orders them by ``value``, ties by ``item`` in byte order.

    Null texts, languages and sources are read as empty.  A source without terms is
    compared too; one that is alone in its language has no pairs.  Repeated rows are
    documents of their own, an empty table gives no rows, other columns are ignored.
    """
    counted = materialize(_term_counts(docs))
    of_term = Window.partitionBy("lang", "term")
    kept = materialize(
        counted.where("term is not null")
        .select(
            "lang", "source", "term", "count", F.sum("count").over(of_term).alias("in_lang"),
            F.sum("docs").over(of_term).alias("docs"), (F.min("source").over(of_term) == F.col("source")).alias("first"),
        )
        .where(F.col("docs") >= least_docs)
    )
    sums = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"), F.count_if("first").alias("terms"))
    whole = Window.partitionBy("lang")
    groups = materialize(
        counted.where("term is null").select("lang", "source").join(sums, ["lang", "source"], "left").na.fill(0, ["n", "terms"])
        .withColumn("terms", F.sum("terms").over(whole))
        .withColumn("total", F.col("n") + F.col("terms"))
        .withColumn("lang_total", F.sum("n").over(whole) + F.col("terms"))
        .withColumn("blocks", F.ceil(F.col("terms") * F.count("*").over(whole) / LEAVES_PER_BLOCK).cast("bigint"))
        .withColumn("blocks", F.greatest("blocks", F.lit(1)))
    )
    by_group = groups.select("lang", "source", "total", "lang_total", "blocks")

    placed = kept.join(by_group, ["lang", "source"]).select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "count")
    every = by_group.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), F.col("total").alias("count"))
    blocks = placed.union(every).groupBy("lang", "block").applyInArrow(_block_divergences, "lang string, source string, item string, value bigint")
    pairs = blocks.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def share_of(count: str, total: str) -> str:
        return f"1 + {SCALE} * cast({count} + 1 AS decimal(20, 0)) div {total}"

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    terms = (
        kept.join(by_group, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), F.expr(share_of("count", "total")).alias("p"), F.expr(share_of("in_lang", "lang_total")).alias("q"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
        .select("*", rank)
        .where(F.col("rank") <= best_terms)
    )
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank).union(terms)
