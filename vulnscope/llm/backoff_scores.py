"""How likely each document is under the n-gram counts of all the others.

Documents are dealt to blocks of bounded size.  A block lists its distinct
n-grams and sends them to the parts of the count table, which are divided by
hash; each part adds up what all blocks sent and answers with the totals.  The
block joins them to its documents' n-grams and sums stupid-backoff scores per
document.  An n-gram travels once per block however often it occurs, so
frequent ones make no task larger than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

BLOCK_BYTES, PART_BYTES = 16_000_000, 6_000_000
BACKOFF = 0.4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_keys(text: str | None, order: int) -> list[np.ndarray]:
    """Hashes of the 0-grams (one per word, all alike), words, word pairs, ...

    Entry ``n`` has for each word the n-gram that ends there, as far as there
    is one: its first key belongs to word ``n`` (from 1).
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    keys = [np.zeros(len(hashes), np.uint64)]
    for n in range(1, order + 1):
        if n > len(hashes):
            keys.append(np.zeros(0, np.uint64))
            continue
        longer = hashes if n == 1 else (keys[-1][:-1] * MULTIPLIER) ^ hashes[n - 1 :]
        longer = (longer ^ (longer >> np.uint64(32))) * MULTIPLIER
        keys.append(longer ^ (longer >> np.uint64(29)))
    return keys


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed with like bytes side by side, after their size in bytes."""
    data = numbers.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers of ``packed``, as unsigned ones."""
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(plain, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def backoff_score(keys: list[np.ndarray], totals: list[np.ndarray]) -> float:
    """Sum of log scores of a document's words, its own n-grams not counted.

    ``totals`` has the corpus counts of ``keys``.  A word that no other document
    has counts as seen once.
    """
    others = []
    for key, total in zip(keys, totals):
        _, which, own = np.unique(key, return_inverse=True, return_counts=True)
        others.append(total - own[which])
    score = np.maximum(others[1], 1) / np.maximum(others[0], 1)
    for n in range(2, len(keys)):
        if len(keys[n]):
            seen = others[n] > 0
            context = np.maximum(others[n - 1][:-1], 1)
            score[n - 1 :] = np.where(seen, others[n] / context, BACKOFF * score[n - 1 :])
    return float(np.log(score).sum())


def backoff_scores(docs: DataFrame, order: int = 3) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` and its mean per word for every row.

    A word is scored after the ``order - 1`` words before it, or after fewer
    where no other document has them together.

    A to Z are lower-cased; words are divided by space and ``\\t`` to ``\\r``.  A
    text without words has a ``log_score`` of 0 and no mean.  Repeated rows
    count as documents of their own; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks, n_parts = -(-n_bytes // BLOCK_BYTES), np.uint64(-(-n_bytes // PART_BYTES))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))).repartition("block")

    def ask(table: pa.Table) -> pa.Table:
        found, counts = np.unique(np.concatenate([k for text in table["text"] for k in ngram_keys(text.as_py(), order)]), return_counts=True)
        part = ((found >> np.uint64(32)) * n_parts) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(found) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(found))
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * len(starts), pa.int64()),
                "part": pa.array(part[starts].astype(np.int64)),
                "keys": pa.array([packed(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)], pa.binary()),
                "counts": pa.array([packed(counts[a:b]) for a, b in zip(starts, ends)], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in table["keys"]]
        counts = np.concatenate([unpacked(x.as_py()) for x in table["counts"]])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, counts)[which].astype(np.int64)
        answers = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array([packed(a) for a in answers], pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys = [ngram_keys(text.as_py(), order) for text in table["text"]]
        every = np.concatenate([np.zeros(0, np.uint64), *(k for of_text in keys for k in of_text)])
        by_key = np.argsort(every)
        every = every[by_key]
        starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
        counts = np.diff(starts, append=len(every))
        del every, starts  # a block's arrays are large
        parts = np.argsort(answers["part"].to_numpy())
        answered = np.concatenate([np.zeros(0, np.int64), *(unpacked(answers["totals"][at].as_py()).view(np.int64) for at in parts.tolist())])
        totals = np.empty(len(by_key), np.int64)
        totals[by_key] = np.repeat(answered, counts)
        del by_key, answered, counts
        scores, end = [], 0
        for of_text in keys:
            ends = end + np.cumsum([len(k) for k in of_text])
            scores.append(backoff_score(of_text, np.split(totals[end : ends[-1]], ends[:-1] - end)) if len(of_text[0]) else 0.0)
            end = ends[-1]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array([len(k[0]) for k in keys], pa.int64()),
                "log_score": pa.array(scores, pa.float64()),
            }
        )

    asked = blocks.groupBy("block").applyInArrow(ask, "block bigint, part bigint, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(add_up, "block bigint, part bigint, totals binary")
    scored = blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_words bigint, log_score double"
    )
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
