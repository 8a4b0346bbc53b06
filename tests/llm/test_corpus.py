"""Corpus operators against brute-force versions, on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vulnscope.llm import language_id, page_text
from vulnscope.llm.backoff_scores import backoff_scores
from vulnscope.llm.chat_views import speaker_views
from vulnscope.llm.page_text import PageBlocks, composed_page, labelled_page, main_text, trained_labeller
from vulnscope.llm.piece_transducer import PieceTransducer, encode_pieces, piece_trie
from vulnscope.llm.quality_rules import judge_documents, keep_documents, policy_ablation
from vulnscope.llm.sequence_packing import WordEncoder, length_class, pack_documents, solve_patterns
from vulnscope.llm.shingle_join import CELLS, PrefixIndex, keep_first_copies, near_copies
from vulnscope.llm.url_rules import judge_urls
from vulnscope.llm.vector_search import nearest_vectors

def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, texts, none):
    for row in judge_documents(docs).collect():
        text = texts[row.doc_id] or ""
        words = words_of(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = {row.doc_id for row in judge_documents(docs).where("kept").collect()}
    whole = keep_documents(docs)
    assert whole.columns == docs.columns and {row.doc_id for row in whole.collect()} == kept
    ablation = {row.rule: row.n_failed for row in policy_ablation(judge_documents(docs)).collect()}
    assert ablation["few_words"] == sum(len(words_of(t)) < 10 for t in texts)
    assert judge_documents(none).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies(docs, texts, none, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    least = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= percent * len(one | other):
                    least[a] = min(least[a], least[b])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near_copies(docs, size, percent).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    if size == 5:
        first = keep_first_copies(docs)
        assert first.columns == docs.columns and sorted(r.doc_id for r in first.collect()) == sorted(set(least))
        assert near_copies(none).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_share_an_index_entry(percent):
    rng = np.random.default_rng(percent)
    index, n_similar = PrefixIndex(percent, rng.integers(1, 9, CELLS)), 0
    for _ in range(2000):
        one = np.unique(rng.integers(0, 2**64, int(2 ** rng.uniform(0, 9)), np.uint64))
        differ = len(one) * (100 - percent) // 100
        other = np.append(one[rng.integers(0, differ + 1) :], rng.integers(0, 2**64, rng.integers(0, differ + 1), np.uint64))
        common = len(np.intersect1d(one, other))
        if 100 * common >= percent * (len(one) + len(np.unique(other)) - common):
            n_similar += 1
            assert len(np.intersect1d(index.entries(one), index.entries(np.unique(other))))
    assert n_similar > 500


@pytest.mark.parametrize("order, given", [(3, {}), (2, {"order": 2}), (5, {"order": 5})])
def test_backoff_scores(docs, texts, none, order, given):
    def grams(words):
        return [tuple(words[i : i + n]) for n in range(order + 1) for i in range(len(words) - max(n, 1) + 1)]

    of_text = [(t or "").encode().lower().split() for t in texts]
    total = Counter(g for words in of_text for g in grams(words))
    for row in backoff_scores(docs, **given).collect():
        words, score = of_text[row.doc_id], 0.0
        others = Counter(total)
        others.subtract(grams(words))
        for i, word in enumerate(words):
            p = max(others[(word,)], 1) / others[()]
            for n in range(1, min(i, order - 1) + 1):
                longer = others[tuple(words[i - n : i + 1])]
                p = longer / others[tuple(words[i - n : i])] if longer else 0.4 * p
            score += math.log(p)
        assert row.n_words == len(words) and row.log_score == pytest.approx(score)
    assert backoff_scores(none).count() == 0


def test_pieces_equal_the_tokenizers_own(docs, texts, none):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = SentencePieceProcessor(model_file=file), PieceTransducer(file)
    for text in [*filter(None, texts), "  two   spaces  ", " " * 40 + "end", "漢字 😀 ж\t12.5", "def f(x):\n    return x"]:
        assert own.encode(text) == model.encode(text) and own.decode(own.encode(text)) == text
    rows = encode_pieces(docs).collect()
    assert all(row.restored and row.ids == model.encode(texts[row.doc_id] or "") for row in rows) and len(rows) == len(texts)
    assert encode_pieces(none).count() == 0


def test_words_are_searched_once_whatever_mark_follows():
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, text = PieceTransducer(file), "word, word. (word)\nword;\n word \n\n  it's"
    assert own.encode(text) == SentencePieceProcessor(model_file=file).encode(text)
    assert [word for word in own if word.startswith("word")] == ["word"]


def test_the_path_of_least_cost_is_taken():
    own = PieceTransducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own.apart.clear()
    own._stay_apart = lambda left, right: True  # several paths lead to a place
    own.arcs = piece_trie(("▁ab", "bcd", "cd"))
    own.id_of = {piece: at for at, piece in enumerate(("▁", "a", "b", "c", "d", "▁ab", "bcd", "cd"))}
    assert own["abcd"] == (5, 7)


def test_packing(docs, texts, none):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(docs).toPandas()
    for doc_id, part in rows.groupby("doc_id"):
        ids = np.array([*model.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert set(part.doc_tokens) == {len(ids)} and part.length.sum() == len(ids)
        assert all(row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes()) for row in part.itertuples())
        assert sorted(part.start) == (part.sort_values("start").length.cumsum() - part.sort_values("start").length).tolist()
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part.length.sum() <= 2048 and (part.length.cumsum() - part.length == part.offset).all()
    assert set(rows.sequence_id) == set(range(rows.sequence_id.max() + 1)) and set(rows.doc_id) == set(range(len(texts)))
    assert pack_documents(none).count() == 0


def test_words_are_encoded_once_whatever_mark_follows():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, model = WordEncoder(file), Tokenizer.from_file(file)
    # Made up: words with marks, contractions, and special tokens within the text.
    for text in ("Word, word. WORD", "it's we'RE 'tis a=\u0338b x...", "a.<|endoftext|>b, c.<|ENDOFTEXT|>"):
        assert encoder.encode([text.encode()])[0].tolist() == [*model.encode(text, add_special_tokens=False).ids, 1]
    assert [word for word in encoder.codes if b"word" in word.lower()] == [b"word"]


@pytest.mark.parametrize("low, high", [(1, 2048), (600, 1100), (300, 900)])
def test_patterns_place_every_piece(low, high):
    lengths = np.random.default_rng(1).integers(low, high, 20_000)
    sizes, demand = np.unique(np.minimum(length_class(lengths), 2048), return_counts=True)
    found = solve_patterns(sizes, demand)
    assert (sum(times * counts for times, counts in found) == demand).all()
    assert all(counts @ sizes <= 2048 for _, counts in found)


def test_few_documents_are_packed_soon():
    for seed in range(15):
        rng = np.random.default_rng(seed)
        lengths = [rng.integers(1, 2049, 300), rng.integers(300, 1100, 300), np.minimum(rng.lognormal(5, 1.5, 300), 2047).astype(int) + 1][seed % 3]
        sizes, demand = np.unique(np.minimum(length_class(lengths[: rng.integers(1, 301)]), 2048), return_counts=True)
        found = solve_patterns(sizes, demand)
        assert (sum(times * counts for times, counts in found) == demand).all()
        assert all(counts @ sizes <= 2048 for _, counts in found)
        assert sum(times for times, _ in found) <= 1.12 * (sizes @ demand) / 2048 + 1


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 6)), 1)
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(300, None, 0), (350, [1.0, None], 0), (400, [float("nan")] * 6, 0), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, block int")
    whole = np.floor(vectors * 256).astype(int)
    got = {}
    for row in nearest_vectors(table).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != query)[:5]
        assert got.pop(query) == [(i, -s) for s, i in best]
    assert not got and nearest_vectors(table.limit(0)).count() == 0


def test_url_verdicts(spark):
    urls = {
        "https://a.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.org?q=/es/": ("x.org", "", None, "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://casino-x.net/a": ("casino-x.net", "/a", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "", "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows + rows[:2], "page_id bigint, url string, html string, rule string")
    judged = judge_urls(pages).collect()
    got = {row.url: (row.host, row.path, row.rule, row.verdict) for row in judged}
    assert got == urls and len(judged) == len(rows) + 2 and judge_urls(pages.limit(0)).count() == 0


def test_speaker_views(spark):
    # Chat turns made up for this test: a long conversation with repeated, empty and unnumbered messages.
    rng = random.Random(14)
    turns = [(1, 0, "system", "be brief"), (2, 0, "system", "x"), (3, None, "cy", "?"), (3, 70, None, "context")]
    turns += [(1, at, rng.choice(["ann", "bob"]), rng.choice(["hi <|end|>", None, "", "é 😀"])) for at in range(1, 131) for _ in range(rng.choice([1, 1, 2]))]
    turns += [turns[-1]] * 2
    frame = spark.createDataFrame([(*t, 1, 2) for t in turns], "conv_id bigint, turn bigint, role string, text string, part int, n int")
    want = {}
    for conv, speaker in ((1, "ann"), (1, "bob"), (3, "cy")):
        text, spans, n_own = "", [], 0
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1], t[2] is not None, t[2], t[3] is not None, t[3]))
        for _, _, role, body in own:
            text += "<|system|>\n" if role in (None, "system") else "<|assistant|>\n" if role == speaker else f"<|user:{role}|>\n"
            said = (body or "").replace("<|", "< |") + "<|end|>\n"
            if role == speaker:
                spans.append((len(text), len(text) + len(said)))
            text += said
        want[conv, speaker] = (len(own), len(spans), text, spans)
    views = speaker_views(frame)
    assert {(r.conv_id, r.speaker): (r.n_messages, r.n_own, r.text, [tuple(s) for s in r.loss_spans]) for r in views.collect()} == want
    assert want[1, "ann"][2].startswith("<|system|>\nbe brief") and speaker_views(frame.limit(0)).count() == 0


def test_messages_without_a_conversation_are_one(spark):
    # Chat turns made up for this test.
    turns = [(None, 0, "ann", "hi"), (None, 1, "bob", "yes"), (1, 0, "ann", "hello")]
    rows = speaker_views(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.speaker, r.n_messages, r.n_own) for r in rows} == {(None, "ann", 2, 1), (None, "bob", 2, 1), (1, "ann", 1, 1)}


def test_language_from_text_and_priors(spark):
    samples = {"de": "der die und nicht ist ein auf", "en": "the and not is one with that", "es": "el los y no es uno con que", "fr": "le les et pas est un avec"}
    rng = random.Random(5)
    rows = [(i * 4 + k, " ".join(rng.choices(s.split(), k=20)), lang, f"site.{lang}") for i in range(40) for k, (lang, s) in enumerate(samples.items())]
    # One made-up word says little: the host and the declaration decide.
    rows += [(1000, "xqzj", "fr", "site.fr"), (1001, "xqzj", "de", "site.de"), (1002, "12 !", "en", None), (1003, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    judged = language_id.identify_languages(language_id.document_evidence(docs), language_id.text_model(docs))
    got = {row.doc_id: (row.language, row.kept) for row in judged.collect()}
    assert all(got[i] == (lang, True) for i, _, lang, _ in rows[:-4])
    assert [got[i][0] for i in range(1000, 1004)] == ["fr", "de", None, None] and not got[1003][1]
    assert language_id.keep_identified(docs).count() == len(rows) - 2
    assert language_id.keep_identified(docs.limit(0)).count() == 0


def test_main_text(spark):
    html = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1>'
        '<p>First\n  part<br>goes on here with some words.<p><b>Second part of it all.</p><div class="ad">Buy now</div></article>'
        '<section id="comments"><p>Nice article, thank you for it.</p></section><footer>&copy; site</footer></body></html>'
    )
    pages = spark.createDataFrame([(1, "u", html, 1), (2, None, None, 1), (3, "u", "", 1)], "page_id bigint, url string, html string, text int")
    got = {row.page_id: (row.text, row.n_chars) for row in main_text(pages).collect()}
    text = "A & B\nFirst part goes on here with some words.\nSecond part of it all."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_all_words_of_a_long_block_count():
    start, whole = (page_text.block_features([((), text, 0)])[0] for text in ("one " * 1000, "one " * 1000 + "two " * 3000))
    words = slice(page_text.PATH_SIZE, page_text.PATH_SIZE + page_text.WORD_SIZE)
    assert start[words].max() == pytest.approx(1, abs=1e-3)
    assert sorted(whole[words])[-2:] == pytest.approx([0.25, 0.75], abs=1e-3)


def test_held_out_blocks():
    rng = random.Random(77)
    pages = [labelled_page(composed_page(rng)) for _ in range(200)]
    labels = trained_labeller().label([features for features, _ in pages])
    right = sum((found == (known > 0)).sum() for found, (_, known) in zip(labels, pages))
    assert right > 0.97 * sum(len(known) for _, known in pages)
    assert PageBlocks("<p>a<script>b</script>").blocks[0][1] == "a" and page_text.FEATURES > 0
