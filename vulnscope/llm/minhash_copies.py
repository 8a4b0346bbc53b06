"""Near copies found by min-max hashing.

A document's shingle set is permuted by multiplication, and both the least and
the greatest value under each permutation enter its signature: two samples of
the set for one hash evaluation.  Signatures are cut into bands; documents that
agree in a band are candidates.  Candidates are grouped and their full sets
compared, so every link that is returned is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.llm.components import components
from vulnscope.llm.shingle_join import SAME_SET, mix, shingle_set, verified_links
from vulnscope.sources.staging import materialize

#: Permutations of a band, each of which gives two values, and bands of a signature.
#: Sets with a similarity of 0.85 share no band once in 200,000 times, with 0.8 once in 2,700.
BAND_PERMUTATIONS, BANDS = 3, 26
MULTIPLIERS = np.random.default_rng(7).integers(2**31, 2**32, BAND_PERMUTATIONS * BANDS, np.uint32) | np.uint32(1)
#: Shingles permuted at a time; they stay in the processor's cache.
SHINGLES_PER_STEP = 1000


def min_max_signature(tokens: np.ndarray) -> np.ndarray:
    """The least and the greatest of ``tokens`` under every permutation."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least, greatest = np.full(len(MULTIPLIERS), 2**32 - 1, np.uint32), np.zeros(len(MULTIPLIERS), np.uint32)
    for at in range(0, len(short), SHINGLES_PER_STEP):
        permuted = MULTIPLIERS[:, None] * short[at : at + SHINGLES_PER_STEP]
        least, greatest = np.minimum(least, permuted.min(axis=1)), np.maximum(greatest, permuted.max(axis=1))
    return np.stack([least, greatest], axis=1).ravel()


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature; equal bands in other places differ."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, -1).T.astype(np.uint64):
        keys = mix((keys + column) * np.uint64(0x9E3779B97F4A7C15))
    return keys


def _signed_sets(docs: DataFrame, words: int) -> DataFrame:
    """Each row's number of shingles, a 128-bit fingerprint of its set and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bands = np.zeros((3, batch.num_rows), np.uint64), []
            for at, text in enumerate(batch.column(1)):
                tokens = shingle_set(text.as_py(), words)
                found[:, at] = len(tokens), tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)
                bands.append(band_keys(min_max_signature(tokens)).view(np.int64) if len(tokens) else [])
            columns = [batch.column(0), *map(pa.array, found.view(np.int64)), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *SAME_SET, "bands"])

    return docs.mapInArrow(sign, "doc_id bigint, n_shingles bigint, first bigint, second bigint, bands array<bigint>")


def minhash_copies(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` (from 80) in a hundred;
    ``component_id`` is the least ``doc_id`` that links lead to, and that
    document is ``kept``.  A to Z are lower-cased.  A text with fewer words is one
    shingle; null and empty texts have none, no links, and are kept.  A repeated
    ``doc_id`` gives a row each time.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sets = materialize(_signed_sets(docs, words))
    # Equal sets are one document from here on, which removes the largest groups.
    distinct = materialize(
        sets.where("n_shingles > 0").groupBy(*SAME_SET).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    )
    # Only the least document of a band is a partner in it: a band that very many
    # share gives as many links, never pairs, and is added up before it travels.
    entries = distinct.select("id", F.explode("bands").alias("band"))
    least = entries.groupBy("band").agg(F.min("id").alias("to"), F.max("id").alias("last")).where("to < last").select("band", "to")
    links = entries.join(least.hint("merge"), "band").where("id > to").select("id", "to").distinct()
    linked = components(verified_links(docs, components(links), words, percent))
    classes = distinct.join(linked.hint("merge"), "id", "left").select(*SAME_SET, F.coalesce("component", "id").alias("component_id"))
    return (
        sets.join(classes.hint("merge"), [*SAME_SET], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
