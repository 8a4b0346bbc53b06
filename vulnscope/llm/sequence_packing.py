"""Documents packed into fixed-length token sequences by column generation.

Documents are tokenized and cut where they exceed a sequence.  The lengths of
the pieces form a histogram of bounded size.  On it a cutting-stock problem is
solved: a linear program chooses how often to use each pattern of lengths, a
knapsack by dynamic programming finds patterns that lower its cost, and the
rounded pattern counts are dealt to the pieces by their rank within a length
class.  Only the histogram reaches the driver.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.sources.staging import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Words whose ids a task remembers; more are encoded again.
REMEMBERED_WORDS = 700_000
#: Bytes of text encoded at a time.
TEXT_PER_STEP = 2_000_000
#: Rounds of the linear program without progress after which it ends.
MAX_STALLED = 40
#: Pieces of a length class ranked by one task.
PIECES_PER_TASK = 200_000
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


#: Ends a text; as it is no UTF-8, no text holds it.
TEXT_END = b"\xff"
#: Words encoded together, with a special token between them.
WORDS_PER_TEXT = 64
#: Punctuation after a letter.
MARKS = re.compile(rb"[!-/:-@\[-`{-~](?<=[A-Za-z].)")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    The tokenizer drops white space and never joins words across it, so the
    ids of a text are those of its words in order.  If it also divides words before
    punctuation or reads capitals as small letters, so does the encoder: then fewer
    different words are encoded.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.border, self.border_id = max((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items())
        normalizer, divider = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = string.ascii_letters
        self.folds_case = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()
        self.divides = divider is not None and all(len(divider.pre_tokenize_str("a" + mark)) == 2 for mark in string.punctuation)
        self._forget()

    def _forget(self) -> None:
        self.codes = {TEXT_END: 0}
        self.starts, self.sizes, self.ids = np.zeros(1, np.int32), np.ones(1, np.int32), np.array([END_ID], np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        plain = [w for w in words if b"<|" not in w]
        special = [w for w in words if b"<|" in w]
        joined = [self.border.join(w.decode() for w in plain[at : at + WORDS_PER_TEXT]) + self.border for at in range(0, len(plain), WORDS_PER_TEXT)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        sizes = np.diff(np.append(-1, np.flatnonzero(ids == self.border_id))) - 1
        alone = [e.ids for e in self.tokenizer.encode_batch([w.decode() for w in special], add_special_tokens=False)]
        ids = np.concatenate([ids[ids != self.border_id], np.array(list(chain.from_iterable(alone)), np.uint32)])
        sizes = np.append(sizes, [len(x) for x in alone]).astype(np.int32)
        self.codes.update(zip(plain + special, range(len(self.codes), len(self.codes) + len(words))))
        self.starts = np.append(self.starts, (len(self.ids) + np.cumsum(sizes) - sizes).astype(np.int32))
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids)

    def _simplified(self, text: bytes) -> bytes:
        """A text with the same ids and fewer different words."""
        if b"<|" in text:  # perhaps a special token, which must stay as it is
            return text
        text = text.lower() if self.folds_case else text
        return MARKS.sub(rb" \g<0>", text) if self.divides else text

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text and ``END_ID``, as unsigned 32-bit numbers."""
        words = (b" \xff ".join(map(self._simplified, texts)) + b" \xff").split()
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.flatnonzero(codes < 0).tolist()
        if unknown:
            new = {words[at] for at in unknown}
            if len(self.codes) + len(new) > REMEMBERED_WORDS:
                self._forget()
                unknown, new = range(len(words)), set(words) - {TEXT_END}
            self._learn(sorted(new))
            codes[unknown] = [self.codes[words[at]] for at in unknown]
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[codes] - ends + sizes, sizes) + np.arange(ends[-1])].astype("<u4")
        return np.split(ids, ends[codes == 0][:-1])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process, which keeps its words from task to task."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and ``END_ID``, cut into pieces of at most ``size``.

    A null text is empty and gives one piece that holds ``END_ID`` alone.
    """

    names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).fill_null(b"")
            step = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // TEXT_PER_STEP
            for rows_at in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(step)) + 1):
                if not len(rows_at):
                    continue
                rows, first = [], int(rows_at[0])
                for at, ids in enumerate(encoder.encode(texts.slice(first, len(rows_at)).to_pylist()), first):
                    for start in range(0, len(ids), size):
                        piece = ids[start : start + size]
                        rows.append((keys[at], start, len(piece), zlib.crc32(piece), len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def length_class(lengths: np.ndarray) -> np.ndarray:
    """Lengths rounded up to a multiple of 1/64 to 1/128 of themselves; exact to 128."""
    lengths = np.asarray(lengths, np.int64)
    step = 2 ** np.maximum(0, np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64) - 7)
    return -(-lengths // step) * step


def _best_fills(sizes: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Most value for each room up to ``size``, and the item last put in (-1: none)."""
    best, last = np.zeros(size + 1), np.full(size + 1, -1)
    fits = np.searchsorted(sizes, np.arange(size + 1), "right")
    for room in range(1, size + 1):
        best[room] = best[room - 1]
        if fits[room]:
            value = best[room - sizes[: fits[room]]] + values[: fits[room]]
            at = int(value.argmax())
            if value[at] > best[room]:
                best[room], last[room] = value[at], at
    return best, last


def _pattern(sizes: np.ndarray, last: np.ndarray, room: int, first: int) -> np.ndarray:
    """The items behind ``_best_fills`` for ``room``, and one of ``first``."""
    counts = np.zeros(len(sizes))
    counts[first] += 1
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return counts


def _fill(sizes: np.ndarray, most: np.ndarray, size: int) -> np.ndarray:
    """A pattern filled with the longest items first, ``most`` of each at most."""
    counts, room = np.zeros(len(sizes), np.int64), size
    for item in range(len(sizes) - 1, -1, -1):
        counts[item] = min(most[item], room // sizes[item])
        room -= counts[item] * sizes[item]
    return counts


def _first_patterns(sizes: np.ndarray, demand: np.ndarray, size: int) -> np.ndarray:
    """As many patterns as lengths, each the last to use one of the lengths.

    They are filled longest first and form a regular matrix whose solution
    covers the demand.
    """
    basis, left, open_ = np.zeros((len(sizes), len(sizes))), demand.astype(float), np.ones(len(sizes), bool)
    while open_.any():
        most = np.where(open_, np.maximum(np.ceil(left), 0), 0).astype(np.int64)
        longest = int(np.flatnonzero(open_).max())
        most[longest] = max(most[longest], 1)
        counts = _fill(sizes, most, size)
        ratio = np.where(counts > 0, left / np.maximum(counts, 1), np.inf)
        done = int(ratio.argmin())
        basis[:, done] = counts
        left = left - max(ratio[done], 0) * counts
        left[done], open_[done] = 0, False
    return basis


def _filled(sizes: np.ndarray, demand: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """(times, pieces of each length) that place ``demand``, longest pieces first."""
    chosen, left = [], demand.astype(np.int64)
    while left.any():
        counts = _fill(sizes, left, size)
        used = counts > 0
        n = int((left[used] // counts[used]).min())
        chosen.append((n, counts))
        left = left - n * counts
    return chosen


def _priced_patterns(sizes: np.ndarray, demand: np.ndarray, size: int, gap: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The basis of the linear program: patterns, how often each is used and its cost.

    Ends when the cost is within ``gap`` of its bound, when no whole number of
    sequences lies between the two, or when ``MAX_STALLED`` rounds in a row
    brought nothing: any basis gives a valid packing.
    """
    m = len(sizes)
    basis, cost, center = _first_patterns(sizes, demand, size), np.ones(m), sizes / size
    inverse, bound = np.linalg.inv(basis), center @ demand  # no sequence holds more than ``size``
    # Slightly different demands keep equal ones from exchanging patterns in circles.
    apart = demand * (1 + 1e-7 * np.linspace(1, 2, m)) + 1e-6 * np.linspace(1, 2, m)

    def enter(column: np.ndarray, price: float) -> bool:
        direction, level = inverse @ column, np.maximum(inverse @ apart, 0)
        usable = direction > 1e-5
        if not usable.any():
            return False
        out = int(np.where(usable, level / np.where(usable, direction, 1), np.inf).argmin())
        basis[:, out], cost[out] = column, price
        inverse[out] /= direction[out]
        rest = np.arange(m) != out
        inverse[rest] -= np.outer(direction[rest], inverse[out])
        return True

    sound, reached_cost, stalled = (basis.copy(), cost.copy()), np.inf, 0
    while stalled < MAX_STALLED:
        total = (cost @ inverse) @ demand
        if total <= (1 + gap) * bound or np.ceil(total - 1e-6) <= np.ceil(bound - 1e-6):
            break
        stalled = 0 if total < reached_cost - 1e-6 * bound else stalled + 1
        reached_cost = min(reached_cost, total)
        values = cost @ inverse
        if values.min() < -1e-7 and enter(-np.eye(m)[values.argmin()], 0.0):
            continue  # more pieces than asked for are cheaper
        # Prices between those of the basis and the best known keep the
        # patterns from swinging between extremes.
        mixed = np.maximum(0.7 * center + 0.3 * values, 0)
        best, last = _best_fills(sizes, mixed, size)
        whole = mixed + best[size - sizes]
        if (reached := mixed @ demand / whole.max()) > bound:
            bound, center = reached, mixed / whole.max()
        entered = False
        for item in np.argsort(-whole)[:64]:
            column = _pattern(sizes, last, size - sizes[item], item)
            if (cost @ inverse) @ column > 1 + 1e-6:
                entered |= enter(column, 1.0)
        if not entered:
            if np.allclose(mixed, values):
                break  # no pattern is worth more than a sequence: optimal
            center = values
        inverse = np.linalg.pinv(basis)
        if np.abs(basis @ inverse - np.eye(m)).max() > 1e-6:  # the exchanges lost their precision
            basis, cost = sound
            break
        sound = basis.copy(), cost.copy()
    return basis, np.maximum(np.linalg.pinv(basis) @ demand, 0), cost


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, size: int = SEQUENCE_TOKENS, gap: float = 3e-3) -> list[tuple[int, np.ndarray]]:
    """(times, pieces of each length) so that every piece has its place.

    How often each pattern is used is rounded down; what remains, a number of
    pieces that does not depend on the number of documents, is filled in
    greedily, longest first.  So is everything where that takes fewer sequences,
    as it may for few documents.
    """
    if not len(sizes):
        return []
    basis, times, cost = _priced_patterns(sizes, demand, size, gap)
    chosen, left = [], demand.astype(np.int64)
    for at in np.flatnonzero(cost):
        counts = basis[:, at].round().astype(np.int64)
        used = counts > 0
        n = int(min(np.floor(times[at] + 1e-6), (left[used] // counts[used]).min()))
        if n:
            chosen.append((n, counts))
            left = left - n * counts
    chosen += _filled(sizes, left, size)
    return min(chosen, _filled(sizes, demand, size), key=lambda found: sum(times for times, _ in found))


def _ranked(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """``rank`` of each piece in its length class, from 0, without gaps.

    A class is dealt to several tasks by a hash; a task numbers its share, and
    the shares' sizes give where each begins.
    """
    shares = -(-n_pieces // PIECES_PER_TASK) * 16
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    before = Window.partitionBy("class").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    begins = dealt.groupBy("class", "share").count().select(
        "class", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin")
    )
    within = Window.partitionBy("class", "share").orderBy("doc_id", "start")
    return (
        dealt.withColumn("at", F.row_number().over(within) - 1)
        .join(begins, ["class", "share"])
        .withColumn("rank", F.col("begin") + F.col("at"))
        .drop("share", "at", "begin")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """A row per piece with the sequence that holds it and its place there.

    Columns: those of ``PIECE_SCHEMA``, ``sequence_id`` (from 0, without gaps)
    and ``offset``.  Equal rows are packed once each; an empty table gives no
    rows; other columns are ignored.  ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(token_pieces(docs, tokenizer_file, size))
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    exact = np.array(sorted(lengths), np.int64)
    classes = np.minimum(length_class(exact), size)
    sizes, which = np.unique(classes, return_inverse=True)
    demand = np.bincount(which, [lengths[n] for n in exact.tolist()], len(sizes)) if len(sizes) else np.zeros(0)

    # For each run of ranks in a class: its first rank, how many pieces a
    # sequence takes of the class, and the first sequence.
    runs, taken, sequence = [], np.zeros(len(sizes), np.int64), 0
    for times, counts in solve_patterns(sizes, demand, size):
        for item in np.flatnonzero(counts):
            runs.append((item, taken[item], counts[item], sequence))
            taken[item] += times * counts[item]
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = runs[:, 0] * 2**48 + runs[:, 1]
    of_length = np.zeros(size + 1, np.int64)
    of_length[exact] = which

    @F.pandas_udf("bigint")
    def class_of(length):
        return pd.Series(of_length[length.to_numpy()])

    @F.pandas_udf("bigint")
    def sequence_of(item, rank):
        at = np.searchsorted(keys, item.to_numpy() * 2**48 + rank.to_numpy(), "right") - 1
        return item * 0 + runs[at, 3] + (rank.to_numpy() - runs[at, 1]) // runs[at, 2]

    ranked = _ranked(pieces.withColumn("class", class_of("length")), sum(lengths.values()))
    earlier = Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.withColumn("sequence_id", sequence_of("class", "rank"))
        .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )
