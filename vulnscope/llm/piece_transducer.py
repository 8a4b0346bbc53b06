"""Subword pieces read from a text by a weighted finite-state transducer.

The transducer is compiled from a SentencePiece model with merge ranks.  Its
normaliser puts a space before the text and writes spaces as ``▁``.  A state is
a place in the word with the piece that led there; an arc reads one more piece
and exists only if no earlier merge would have joined the two across their
border.  Characters without a piece pass through arcs that write their bytes.
Composed with a word this gives a small graph, and its shortest path in the
tropical semiring, where each arc costs one, is the word's encoding, the same as by merging in order.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose paths a task remembers; more are searched again.
REMEMBERED_WORDS = 600_000
NO_ARCS: dict = {}


def piece_trie(pieces: Iterable[str]) -> dict:
    """Nested dictionaries by character; a piece stands under ``""`` where it ends."""
    trie: dict = {}
    for piece in pieces:
        node = trie
        for char in piece:
            node = node.setdefault(char, {})
        node[""] = piece
    return trie


def free_marks(pieces: Iterable[str]) -> re.Pattern[str]:
    """ASCII punctuation after an ASCII letter, if no piece has it there."""
    after_letter = {right for piece in pieces for left, right in pairwise(piece) if left in ascii_letters}
    marks = re.escape("".join(c for c in punctuation if c not in after_letter))
    return re.compile(rf"[{marks}](?<=[A-Za-z].)" if marks else "(?!)")


class PieceTransducer(dict):
    """Maps a word to the ids of its shortest path.

    A word stands without its leading space.  Where no piece can cross, words are
    divided further, so that fewer different ones are searched; what follows such a
    border has no leading space and is marked by a ``▁`` instead.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes_of = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i)
            else " ⁇ ".encode() if model.is_unknown(i)
            else model.id_to_piece(i).encode()
            for i in ids
        ]
        self.byte_ids = {self.bytes_of[i][0]: i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.id_of = {model.id_to_piece(i): i for i in plain}
        self.space_runs = {len(p): i for p, i in self.id_of.items() if not p.strip(SPACE)}
        self.rank: dict[str, int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.apart: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        merged = sorted((-model.get_score(i), i) for p, i in self.id_of.items() if len(p) > 1 and p.strip(SPACE))
        for rank, (_, i) in enumerate(merged):
            piece = model.id_to_piece(i)
            for at in range(1, len(piece)):
                left, right = piece[:at], piece[at:]
                if all(len(x) == 1 or x in self.halves for x in (left, right)) and self._stay_apart(left, right):
                    self.rank[piece], self.halves[piece] = rank, (left, right)
                    break
        self.arcs = piece_trie(self.halves)
        self.marks, self.lines_apart = free_marks(self.halves), not any("\n" in piece for piece in self.halves)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging in order leaves a border between two pieces.

        Their last merges are undone one by one, latest first; a merge across
        the border must not have come before the one just undone.
        """
        before = len(self.rank) + 1
        while True:
            if self.rank.get(left + right, before) < before:
                return False
            of_left, of_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if of_left == of_right == -1:
                return True
            if of_left > of_right:
                before, left = of_left, self.halves[left][1]
            else:  # of equal merges the left one comes first
                before, right = of_right + 1, self.halves[right][0]

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.apart.clear()
        text = word[1:] if word.startswith(SPACE) else SPACE + word
        apart = self.apart
        # For each place: the last piece -> (cost, place before, piece before).
        states: list[dict[str, tuple[int, int, str]]] = [{} for _ in range(len(text) + 1)]
        states[0][""] = (0, 0, "")
        for at, here in enumerate(states[:-1]):
            if not here:
                continue
            pieces, node = [text[at]], self.arcs.get(text[at], NO_ARCS)
            for char in text[at + 1 :]:
                node = node.get(char)
                if node is None:
                    break
                if "" in node:
                    pieces.append(node[""])
            for last, (cost, _, _) in here.items():
                known, reached = apart[last], (cost + 1, at, last)
                for piece in pieces:
                    free = known.get(piece)
                    if free is None:
                        free = known[piece] = not last or self._stay_apart(last, piece)
                    if free:
                        there = states[at + len(piece)]
                        if piece not in there or reached[0] < there[piece][0]:
                            there[piece] = reached
        at, last, path = len(text), min(states[-1], key=lambda p: states[-1][p][0]), []
        while at:
            path.append(last)
            _, at, last = states[at][last]
        found = self[word] = tuple(
            chain.from_iterable(
                (self.id_of[p],) if p in self.id_of else (self.byte_ids[b] for b in p.encode()) for p in reversed(path)
            )
        )
        return found

    def _spaces(self, n: int) -> list[int]:
        """Ids of ``n`` spaces in a row, which merge last and from the left."""
        runs: list[int] = []
        for _ in range(n):
            runs.append(1)
            while len(runs) > 1 and runs[-2] + runs[-1] in self.space_runs:
                runs[-2:] = [runs[-2] + runs[-1]]
        return [self.space_runs[run] for run in runs]

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = self.marks.sub(r" ▁\g<0>", text.replace(SPACE, " "))
        if self.lines_apart:
            text = text.replace("\n", " ▁\n ▁")
        words = text.split(" ")
        if "" not in words:
            return list(chain.from_iterable(map(self.__getitem__, words)))
        ids, spaces = [], 0
        for word in words:
            if not word:
                spaces += 1
                continue
            path = self[word]
            if spaces and path[:1] == (self.space_runs[1],):
                spaces, path = spaces + 1, path[1:]
            ids += self._spaces(spaces)
            ids += path
            spaces = 0
        return ids + self._spaces(spaces)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def transducer(model_file: str) -> PieceTransducer:
    """The compiled transducer, one per process."""
    return PieceTransducer(model_file)


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, piece ``ids`` and whether they decode to the text, per row.

    A null or empty text has no ids.  ``restored`` is false only for texts that
    hold ``▁`` itself, which the model reads as a space.  Repeated rows are
    encoded one by one, other columns ignored.  ``model_file`` defaults to
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = transducer(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids, restored = [], []
                for value in batch.column(1):
                    text = value.as_py() or ""
                    found = pieces.encode(text)
                    ids.append(np.array(found, np.int32))
                    restored.append(pieces.decode(found) == text)
                offsets = pa.array(np.append(0, np.cumsum([len(x) for x in ids])), pa.int32())
                column = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0), column, pa.array(restored)], ["doc_id", "ids", "restored"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id bigint, ids array<int>, restored boolean")
