"""The main text of web pages, by labelling every block of text on the page.

A page is read as the sequence of its text blocks.  Each is described by the
tags, classes and ids around it, by hashed words and by its share of links; a
bidirectional LSTM (numpy) reads the whole sequence, so a block is judged with
all others in view.  It is trained here, on layouts composed with known labels.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = frozenset("head iframe noscript script style svg template textarea title".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 512, 64, 24
FEATURES = PATH_SIZE + WORD_SIZE + 4
#: Blocks labelled at a time.
BLOCKS_PER_STEP = 20_000


@lru_cache(maxsize=100_000)
def _slot(word: str, size: int) -> int:
    return crc32(word.encode()) % size


class PageBlocks(HTMLParser):
    """Collects ``blocks``: the words around each, its text, characters in links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self._start()
        self.feed(html)
        self.close()
        self._end_block()

    def _start(self) -> None:
        self.text: list[str] = []
        self.path: tuple[str, ...] = ()
        self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.path, text, self.linked))
        self._start()

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Closes the innermost open ``tag``, unless one of ``within`` lies inside."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p", BLOCK_TAGS - {"p"})
        elif tag == "br":
            self.text.append(" ")
        if tag not in HEAD_TAGS and tag != "head":
            self._close("head")
        if tag in ("li", "dt", "dd", "td", "th", "tr", "option"):
            self._close(tag, frozenset(("ul", "ol", "dl", "table", "select")) | (frozenset(("tr",)) if tag in ("td", "th") else frozenset()))
        if tag not in VOID_TAGS:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self.open.append((tag, (f"<{tag}>", *re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, a slash opens all but void tags

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        tags = [tag for tag, _ in self.open]
        if HIDDEN_TAGS.intersection(tags):
            return
        if not self.path and data.strip():
            self.path = tuple(word for _, words in self.open for word in words)
        if "a" in tags:
            self.linked += len(data)
        self.text.append(data)


def block_features(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """A row for each block."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        row[[_slot(word, PATH_SIZE) for word in path]] = 1
        words = text.lower().split()
        np.add.at(row, [PATH_SIZE + _slot(w, WORD_SIZE) for w in words], 1 / len(words))
        row[-4:] = np.log1p(len(text)) / 8, min(1, linked / len(text)), text[-1] in ".!?:;\"'", 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        h = HIDDEN_SIZE
        self.weights = {
            **{f"in{d}": rng.normal(0, 0.1, (FEATURES, 4 * h)).astype(np.float32) for d in (0, 1)},
            **{f"state{d}": rng.normal(0, 0.2, (h, 4 * h)).astype(np.float32) for d in (0, 1)},
            "out": rng.normal(0, 0.2, (2 * h, 1)).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def _read(self, x: np.ndarray, mask: np.ndarray, d: int) -> tuple[np.ndarray, list]:
        """States over time (pages, blocks, units) in direction ``d``, and what led to them."""
        h = HIDDEN_SIZE
        given, recur = x @ self.weights[f"in{d}"], self.weights[f"state{d}"]
        state = cell = np.zeros((len(x), h), np.float32)
        states, steps = np.zeros((*x.shape[:2], h), np.float32), []
        for t in range(x.shape[1])[:: -1 if d else 1]:
            gates = given[:, t] + state @ recur
            i, f, o = (_sigmoid(gates[:, k * h : (k + 1) * h]) for k in range(3))
            g = np.tanh(gates[:, 3 * h :])
            there = mask[:, t, None]
            before, cell = (state, cell), (f * cell + i * g) * there
            squashed = np.tanh(cell)
            state = o * squashed
            states[:, t] = state
            steps.append((t, i, f, o, g, squashed, there, *before))
        return states, steps

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(x, mask, d)[0] for d in (0, 1)], axis=2)
        return (both @ self.weights["out"])[..., 0] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log-loss over the blocks."""
        h, w = HIDDEN_SIZE, self.weights
        reads = [self._read(x, mask, d) for d in (0, 1)]
        both = np.concatenate([r[0] for r in reads], axis=2)
        error = ((_sigmoid((both @ w["out"])[..., 0] + w["bias"]) - labels) * mask / mask.sum())[..., None]
        found = {"out": np.einsum("btu,btk->uk", both, error), "bias": error.sum(axis=(0, 1))}
        for d, (_, steps) in enumerate(reads):
            into = error @ w["out"][d * h : (d + 1) * h].T
            by_gate = np.zeros((*x.shape[:2], 4 * h), np.float32)
            d_recur, d_state, d_cell = np.zeros_like(w[f"state{d}"]), 0, 0
            for t, i, f, o, g, squashed, there, state, cell in reversed(steps):
                d_state = d_state + into[:, t]
                d_cell = (d_cell + d_state * o * (1 - squashed**2)) * there
                gate = np.concatenate(
                    [d_cell * g * i * (1 - i), d_cell * cell * f * (1 - f), d_state * squashed * o * (1 - o), d_cell * i * (1 - g**2)], axis=1
                )
                by_gate[:, t] = gate
                d_recur += state.T @ gate
                d_state, d_cell = gate @ w[f"state{d}"].T, d_cell * f
            found[f"state{d}"] = d_recur
            found[f"in{d}"] = np.tensordot(x, by_gate, ((0, 1), (0, 1)))
        return found

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page which of its blocks are main text.

        Pages of like length are read together, each with all its blocks.
        """
        order = sorted(range(len(pages)), key=lambda at: len(pages[at]))
        labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        while order:
            longest = max(len(pages[order[-1]]), 1)
            group = [order.pop() for _ in range(min(len(order), max(1, BLOCKS_PER_STEP // longest)))]
            x, mask = _padded([pages[at] for at in group])
            main = self.logits(x, mask) > 0
            for row, at in enumerate(group):
                labels[at] = main[row, : len(pages[at])]
        return labels


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), FEATURES), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for row, page in enumerate(pages):
        x[row, : len(page)], mask[row, : len(page)] = page, 1
    return x, mask


#: Class or id words of regions beside the main text, by kind of content.
ASIDE_WORDS = {
    "links": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toc tabs tags categories related recommended "
    "more share social toolbar skip links sitemap footer bottom header top masthead banner logo",
    "short": "ad ads advert advertisement sponsored promo promotion sponsor notice cookie cookies consent gdpr alert warning popup modal "
    "newsletter subscribe signup login search copyright legal disclaimer footer header widget sidebar aside secondary rail author byline meta",
    "long": "comment comments reply replies discussion respond reviews feedback sidebar aside widget ad advert sponsored promo notice modal",
}
MAIN_WORDS = "article content main post entry body story text page single prose markdown document detail news blog".split()
PLAIN_WORDS = "wrap wrapper container row col inner outer site layout grid block box section left right group holder".split()
MAIN_MARK = "\x02"


def composed_page(rng: random.Random) -> str:
    """A made-up page; blocks of its main text begin with ``MAIN_MARK``."""
    syllables = "an be ci do er fa ge hi in ka le mo nu or pa re sa ti un ve".split()

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice(("", ".", ".", "."))

    def named(tag: str, *names: str) -> str:
        names = tuple(n for n in names if n)
        return f"<{tag}{f' {rng.choice(("class", "class", "id"))}="{rng.choice((" ", "-", "_")).join(names)}"' if names else ''}>"

    def beside(kind: str, tag: str) -> str:
        name = "" if tag not in ("div", "section", "ul", "p") and rng.random() < 0.5 else rng.choice(ASIDE_WORDS[kind].split())
        if kind == "links":
            items = "".join(f'<li><a href="/{i}">{words(1, 5)}</a></li>' for i in range(rng.randint(1, 8)))
            inside = f"<ul>{items}</ul>" if rng.random() < 0.7 else re.sub("</?li>", " ", items)
        else:
            texts = [words(1, 20) if kind == "short" else words(5, 80) for _ in range(rng.randint(1, 2 if kind == "short" else 6))]
            inside = texts[0] if len(texts) == 1 else "".join(f"{rng.choice(('<p>', '<div>', '<h3>', '<li>'))}{t}" for t in texts)
            if tag == "form":
                inside = f"<label>{inside}</label><input><button>{words(1, 2)}</button>"
        return f"{named(tag, name, rng.choice(PLAIN_WORDS) if rng.random() < 0.2 else '')}{inside}</{tag}>"

    def any_beside() -> str:
        kind, tags = rng.choice(
            (("links", "nav header footer aside div section ul"), ("short", "div div div aside footer header form section p"), ("long", "div section aside"))
        )
        return beside(kind, rng.choice(tags.split()))

    def main_block() -> str:
        tag = rng.choice("p p p p p p p h2 h3 li blockquote pre td div".split())
        text = MAIN_MARK + words(*((1, 8) if tag in ("h2", "h3") else rng.choice(((1, 4), (5, 60), (20, 150)))))
        if rng.random() < 0.15:
            text = f"{text} <a href='/x'>{words(1, 4)}</a> {words(1, 9)}"
        if rng.random() < 0.1:
            text = f"<b>{text}<br>"
        inside = f"<{tag}>{text}</{tag}>"
        return {"li": f"<ul>{inside}</ul>", "td": f"<table><tr>{inside}</tr></table>"}.get(tag, inside)

    blocks = [f"<h1>{MAIN_MARK}{words(1, 12)}</h1>"] * (rng.random() < 0.8) + [main_block() for _ in range(rng.randint(1, 20))]
    for _ in range(rng.choice((0, 0, 1, 2))):
        blocks.insert(rng.randint(1, len(blocks)), any_beside())
    tag = rng.choice(("article", "article", "main", "div", "div", "section"))
    name = rng.choice(MAIN_WORDS) if tag in ("div", "section") or rng.random() < 0.3 else ""
    page = f"{named(tag, name)}{''.join(blocks)}</{tag}>"
    for _ in range(rng.choice((0, 0, 1, 2))):
        page = f"{named('div', rng.choice(PLAIN_WORDS + MAIN_WORDS))}{page}{any_beside() if rng.random() < 0.3 else ''}</div>"
    before, after = ("".join(any_beside() for _ in range(rng.randint(0, 4))) for _ in range(2))
    return f"<html><head><title>{words(1, 9)}</title></head><body>{before}{page}{after}</body></html>"


def labelled_page(html: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a page by ``composed_page``."""
    blocks = PageBlocks(html).blocks
    labels = np.array([text.startswith(MAIN_MARK) for _, text, _ in blocks], np.float32)
    return block_features([(path, text.replace(MAIN_MARK, ""), linked) for path, text, linked in blocks]), labels


@lru_cache(maxsize=1)
def trained_labeller(n_pages: int = 2000, epochs: int = 6, seed: int = 0) -> BlockLabeller:
    """A labeller fitted to ``n_pages`` composed pages (Adam, 25 pages a step)."""
    rng, model = random.Random(seed), BlockLabeller(seed)
    pages = [labelled_page(composed_page(rng)) for _ in range(n_pages)]
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        rng.shuffle(pages)
        for at in range(0, n_pages, 25):
            x, mask = _padded([page for page, _ in pages[at : at + 25]])
            labels = np.zeros(mask.shape, np.float32)
            for row, (_, known) in enumerate(pages[at : at + 25]):
                labels[row, : len(known)] = known
            step += 1
            for key, slope in model.gradients(x, mask, labels).items():
                first[key] += 0.1 * (slope - first[key])
                second[key] += 0.001 * (slope**2 - second[key])
                rate = 0.01 * (1 - epoch / epochs)
                model.weights[key] -= (rate * first[key] / (1 - 0.9**step) / (np.sqrt(second[key] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars``, per row.

    Blocks are joined by line feeds, white space inside one becomes one space,
    and character references are decoded.  A null or empty page has an empty
    text.  Repeated rows are read one by one, other columns ignored.
    """
    model = model or trained_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                blocks = [PageBlocks(html.as_py() or "").blocks for html in batch.column(2)]
                labels = model.label([block_features(page) for page in blocks])
                texts = ["\n".join(b[1] for b, main in zip(page, known) if main) for page, known in zip(blocks, labels)]
                columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
