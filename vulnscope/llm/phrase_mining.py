"""Phrases whose words occur together more often than their parts would by chance.

A first pass over the texts sends the counts of all word sequences, as hashes, to
parts of the hash range.  Each part adds them to a Misra-Gries summary.  A summary
forgets counters when it is full, but its capacity exceeds the part's mass divided
by the threshold, so that every frequent phrase survives.  A second pass counts
the survivors exactly and by their words.  Scores follow from joins of that table
with itself.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vulnscope.llm.backoff_scores import packed, unpacked
from vulnscope.llm.shingle_join import mix
from vulnscope.sources.staging import materialize

#: Characters that no phrase crosses, all read as line ends.
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
#: End a piece and a text among the words; as they are no UTF-8, no text holds them.
PIECE_END, TEXT_END = b"\xff", b"\xff\xff"
UNDETERMINED = "und"
#: Bytes of text whose phrases a task holds at once, and bytes for each part of the hash range.
STEP_BYTES, PART_BYTES = 4_000_000, 8_000_000
#: Different phrases that a task counts in the second pass before it sends them.
PHRASES_PER_STEP = 300_000
#: Size of the table that tells survivors in the second pass.  Others that it lets
#: pass are counted too and dropped by their count.
SURVIVOR_BITS = 2**27
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HeavyHitters:
    """A Misra-Gries summary: counts that are at most ``missing`` too low.

    With ``capacity`` counters, ``missing`` stays below the number of all
    occurrences divided by the capacity, in whatever order summaries are merged.
    """

    def __init__(self, capacity: int):
        self.capacity, self.missing = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Adds counted keys, which may repeat."""
        self.keys, which = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        total = np.zeros(len(self.keys), np.int64)
        np.add.at(total, which, np.concatenate([self.counts, counts]))
        if len(total) > self.capacity:
            cut = np.partition(total, -self.capacity - 1)[-self.capacity - 1]
            self.missing += int(cut)
            self.keys, total = self.keys[total > cut], total[total > cut] - cut
        self.counts = total


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts of about ``STEP_BYTES``; longer texts are divided between pieces."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = (text.as_py() or "").encode().lower().translate(PIECE_ENDS)
            while text:
                end = len(text)
                if end > STEP_BYTES:
                    end = text.rfind(b"\n", 0, STEP_BYTES) + 1 or text.find(b"\n", STEP_BYTES) + 1 or end
                langs.append(lang)
                texts.append(text[:end])
                text, size = text[end:], size + end
                if size >= STEP_BYTES:
                    yield langs, texts
                    langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


def _phrases(langs: list[str], texts: list[bytes], longest: int) -> tuple[list[bytes], np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The words of ``texts``, the text that each belongs to, and for one length
    after the other where phrases start and their keys, which depend on the language."""
    words = (b" \xff\xff ".join(texts).replace(b"\n", b" \xff ") + b" \xff\xff").split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    text_end = hashes == np.uint64(xxh3_64_intdigest(TEXT_END))
    end = text_end | (hashes == np.uint64(xxh3_64_intdigest(PIECE_END)))
    of_text = np.cumsum(text_end, dtype=np.int32)

    def of_length() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        piece, starts = np.cumsum(end, dtype=np.int32), np.flatnonzero(~end)
        seeds = np.array([xxh3_64_intdigest(lang.encode()) for lang in langs], np.uint64)
        keys = mix((hashes[starts] ^ seeds[of_text[starts]]) * MULTIPLIER)
        yield starts, keys
        for more in range(1, longest):
            whole = piece[starts] == piece[np.minimum(starts + more, len(words) - 1)]
            starts, keys = starts[whole], keys[whole]
            keys = mix((keys + hashes[starts + more]) * MULTIPLIER)
            yield starts, keys

    return words, of_text, of_length()


def _surviving_keys(rows: DataFrame, threshold: int, longest: int) -> tuple[DataFrame, np.uint64]:
    """``key`` of every phrase with ``threshold`` occurrences, and of few others,
    and the number of parts that place the keys.

    Keys are cut to 32 bits within a part; phrases that agree there only look
    more frequent.
    """
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = np.uint64(n_bytes // PART_BYTES + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _steps(batches):
            for _, keys in _phrases(langs, texts, longest)[2]:
                keys, counts = np.unique(_placed(keys, n_parts), return_counts=True)
                part = keys >> np.uint64(32)
                starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
                spans = list(zip(starts, np.append(starts[1:], len(keys))))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part[starts].astype(np.int64)),
                        pa.array([int(counts[a:b].sum()) for a, b in spans], pa.int64()),
                        pa.array([packed(np.diff(keys[a:b], prepend=part[a] << np.uint64(32))) for a, b in spans], pa.binary()),
                        pa.array([packed(counts[a:b]) for a, b in spans], pa.binary()),
                    ],
                    ["part", "mass", "keys", "counts"],
                )

    def summarize(table: pa.Table) -> pa.Table:
        summary = HeavyHitters(sum(table["mass"].to_pylist()) // threshold + 1)
        first, waiting, size = np.uint64(table["part"][0].as_py() << 32), [], 0
        for at in range(table.num_rows):
            waiting.append((first + np.cumsum(unpacked(table["keys"][at].as_py()), dtype=np.uint64), unpacked(table["counts"][at].as_py()).view(np.int64)))
            size += len(waiting[-1][0])
            if size > 4 * summary.capacity or at == table.num_rows - 1:
                summary.merge(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        frequent = summary.keys[summary.counts + summary.missing >= threshold]
        return pa.table([pa.array(frequent.view(np.int64))], ["key"])

    sent = rows.mapInArrow(send, "part bigint, mass bigint, keys binary, counts binary")
    return sent.groupBy("part").applyInArrow(summarize, "key bigint"), n_parts


def _placed(keys: np.ndarray, n_parts: np.uint64) -> np.ndarray:
    """The part of each key in the upper and its place there in the lower 32 bits."""
    return ((((keys >> np.uint64(32)) * n_parts) >> np.uint64(32)) << np.uint64(32)) | (keys & np.uint64(2**32 - 1))


def _cells(keys: np.ndarray) -> np.ndarray:
    return (mix(keys * MULTIPLIER) % np.uint64(SURVIVOR_BITS)).astype(np.int64)


def _survivor_table(survivors: DataFrame) -> np.ndarray:
    """A bit for every cell that holds a survivor, whatever their number."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_cells(batch.column(0).to_numpy().view(np.uint64)) + 1)], ["cell"])

    found = survivors.mapInArrow(cells, "cell bigint")
    table = np.zeros((SURVIVOR_BITS // 32768, 4096), np.uint8)
    bits = found.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    for row in bits.toLocalIterator():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def frequent_phrases(docs: DataFrame, threshold: int = 100, longest: int = 5) -> DataFrame:
    """``lang, phrase, n_words, count`` of all phrases that occur ``threshold``
    times in a language, single words included, and of the empty phrase, which
    stands for all words of the language."""
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col("text").cast("string"))
    survivors, n_parts = _surviving_keys(rows, threshold, longest)
    table = docs.sparkSession.sparkContext.broadcast(_survivor_table(survivors))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: defaultdict[str, Counter] = defaultdict(Counter)
        for langs, texts in _steps(batches):
            words, of_text, found = _phrases(langs, texts, longest)
            for n, (starts, keys) in enumerate(found, 1):
                if n == 1:
                    for lang, n_words in zip(langs, np.bincount(of_text[starts], minlength=len(texts)).tolist()):
                        totals[lang][b""] += n_words
                cells = _cells(_placed(keys, n_parts))
                passed = (table.value[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
                _, first, counts = np.unique(keys[passed], return_index=True, return_counts=True)
                starts = starts[passed][first]
                for at, text, n_found in zip(starts.tolist(), of_text[starts].tolist(), counts.tolist()):
                    totals[langs[text]][b" ".join(words[at : at + n])] += n_found
            if sum(map(len, totals.values())) > PHRASES_PER_STEP:
                yield from _counted(totals)
                totals.clear()
        yield from _counted(totals)

    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("n_words")
    counted = rows.mapInArrow(count, "lang string, phrase string, count bigint").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counted.where((F.col("count") >= threshold) | (F.col("phrase") == "")).select("lang", "phrase", n_words, "count")


def _counted(totals: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, counts in totals.items():
        phrases = pa.array(list(counts), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), phrases, pa.array(list(counts.values()), pa.int64())], ["lang", "phrase", "count"])


def collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, best: int = 2000, cover_percent: int = 100) -> DataFrame:
    """The ``best`` phrases of each language by how much their words belong together.

    Text is lower-cased (A to Z), divided into pieces at ``.,;:!?`` and line ends,
    and these into words at spaces and tabs.  Phrases have two to ``longest`` words
    and occur ``a`` times, at least ``threshold``.  Cut in two parts that occur
    ``l`` and ``r`` times among ``n`` words, a phrase scores ``1000 a n / (l r)``,
    rounded down, at its weakest cut.  One that lies within a longer frequent phrase
    in ``cover_percent`` of its occurrences is left out.  Ties go to the greater
    ``a``, then to the phrase in byte order.

    A null language is ``und``.  Null and empty texts hold no words, repeated rows
    count each time, an empty table gives no rows, and other columns are ignored.
    """
    frequent = materialize(frequent_phrases(docs, threshold, longest))
    phrases = frequent.where("n_words > 1").select("lang", "phrase", "n_words", F.col("count").alias("a"))
    totals = frequent.where("n_words = 0").select("lang", F.col("count").alias("n"))
    parts = frequent.where("n_words > 0").select("lang", "phrase", "count")

    words, cut = F.split("phrase", " "), F.col("cut")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), cut), " ").alias("left"), F.array_join(F.slice(words, cut + 1, F.col("n_words") - cut), " ").alias("right")
    )
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")).hint("merge"), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")).hint("merge"), ["lang", "right"])
        .join(totals, "lang")
        # Decimals, as the products may pass 64 bits.
        .withColumn("score", F.expr("1000 * cast(a AS decimal(19, 0)) * cast(n AS decimal(19, 0)) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    # A phrase within a longer one is also within one of just one more word.
    inner = F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.col("n_words") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("n_words") - 1), " ")))
    covering = phrases.where("n_words > 2").select("lang", F.col("a").alias("longer"), inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(covering.hint("merge"), ["lang", "phrase"], "left")
        .where(F.coalesce(F.col("longer") * 100 < F.col("a") * cover_percent, F.lit(True)))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
        .withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= best)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
