"""The language of a text from several kinds of evidence, weighed by Bayes' rule.

The text itself is scored by byte trigrams.  What its source declares (a markup
``lang`` attribute, a column) counts as far as such declarations agree with the
texts of this corpus.  The host gives a prior: its own mix of languages,
smoothed by that of its address suffix, which in turn is smoothed by the whole
corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnscope.sources.staging import materialize

LANGUAGES = ("de", "en", "es", "fr")
CODES = 2**15
#: Trigrams overlap; a long text counts as so many independent ones at most.
TEXT_EVIDENCE = 100
#: Documents' worth of the suffix in a host's prior, and of the corpus in a suffix's.
PRIOR_STRENGTH = 10
LEAST_PROBABILITY = 0.5
#: Bytes to lower-case letters; other ASCII characters become spaces.
LETTERS = bytes(b | 32 if chr(b).isalpha() else b if b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def trigram_codes(text: str | None) -> np.ndarray:
    """A code below ``CODES`` for each byte trigram that holds a letter."""
    joined = b" ".join((text or "").encode().translate(LETTERS).split())
    if not joined:
        return np.zeros(0, np.int64)
    b = np.frombuffer(b" " + joined + b" ", np.uint8).astype(np.int64)
    return (b[:-2] * 961 + b[1:-1] * 31 * 7 + b[2:] * 8191) % CODES


def text_model(labelled: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> np.ndarray:
    """Log-probabilities of trigram codes (a row per language).

    Every row of ``labelled`` (``text``, ``lang``) in one of ``languages`` is
    counted.  The counts that reach the driver have a fixed bound, languages
    times ``CODES``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), CODES), np.int64)
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[languages.index(language)] += np.bincount(trigram_codes(text.as_py()), minlength=CODES)
        row, code = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (row, code, counts[row, code])], ["row", "code", "n"])

    rows = labelled.where(F.col("lang").isin(*languages)).select("lang", F.col("text").cast("string"))
    counted = rows.mapInArrow(count, "row bigint, code bigint, n bigint").groupBy("row", "code").agg(F.sum("n").alias("n"))
    table = np.full((len(languages), CODES), 0.1)
    for row in counted.collect():
        table[row["row"], row["code"]] += row["n"]
    return np.log(table / table.sum(axis=1, keepdims=True))


def _text_evidence(text: Column, model: np.ndarray) -> Column:
    """Log-likelihood of the text in each language; null without letters."""

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:  # one at a time: a batch of long texts is held once, not twice
            codes = trigram_codes(value.as_py())
            found.append(model[:, codes].mean(axis=1) * min(len(codes), TEXT_EVIDENCE) if len(codes) else None)
        return pa.array(found, pa.list_(pa.float64()))

    return evidence(text)


def _log_shares(counts: Column, smoothing: Column, strength: float) -> Column:
    """Shares of ``counts`` (per language), smoothed by other shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + strength
    return F.zip_with(counts, smoothing, lambda n, p: (n + strength * p) / total)


def _per_language(languages: tuple[str, ...]) -> Column:
    return F.array(*(F.count_if(F.col("by_text") == at).cast("double") for at in range(len(languages))))


def identify_languages(
    docs: DataFrame, model: np.ndarray, languages: tuple[str, ...] = LANGUAGES, id_col: str = "doc_id"
) -> DataFrame:
    """Language and probability for every row of ``docs``.

    ``docs`` has ``id_col``, ``text``, ``declared`` and ``host``; the suffix of a
    host is what follows its last dot.  Null declarations and hosts are no
    evidence of their own.  A text without letters has a null ``language`` and
    is not ``kept``; one whose best language is less than even likely is not
    either.  Repeated rows are judged one by one.
    """
    judged = _judged(docs, [F.col(id_col).alias("id")], model, languages)
    return judged.select(F.col("id").alias(id_col), "language", "probability", "text_language", "kept")


def _judged(docs: DataFrame, carried: list[Column], model: np.ndarray, languages: tuple[str, ...]) -> DataFrame:
    """The ``carried`` columns of ``docs`` with the verdict of :func:`identify_languages`."""
    host = F.coalesce(F.col("host").cast("string"), F.lit(""))
    rows = docs.select(
        *carried, F.lower(F.split_part(F.coalesce("declared", F.lit("")), F.lit("-"), F.lit(1))).alias("declared"),
        host.alias("host"), F.regexp_extract(host, r"\.([^.]*)$", 1).alias("suffix"), _text_evidence(F.col("text"), model).alias("scores"),
    ).withColumn("by_text", F.array_position("scores", F.array_max("scores")) - 1)

    n = len(languages)
    counted = materialize(rows.groupBy("declared", "host", "suffix").agg(_per_language(languages).alias("n")))

    def summed(*keys: str) -> DataFrame:
        return counted.groupBy(*keys).agg(F.array(*(F.sum(F.col("n")[at]) for at in range(n))).alias("n"))

    whole = np.array((summed().first() or [None])[0] or [0] * n, dtype=object)
    whole = np.array([x or 0 for x in whole], float) + 1
    overall = F.array(*(F.lit(float(x)) for x in whole / whole.sum()))
    suffixes = summed("suffix").select("suffix", _log_shares(F.col("n"), overall, PRIOR_STRENGTH).alias("suffix_prior"))
    hosts = materialize(
        summed("host", "suffix").join(suffixes, "suffix").select("host", _log_shares(F.col("n"), F.col("suffix_prior"), PRIOR_STRENGTH).alias("prior"))
    )
    # How often texts of each language carry the declaration.
    agreeing = materialize(
        summed("declared").select(
            "declared",
            F.when(F.col("declared") == "", F.array(*[F.lit(1.0)] * n))
            .otherwise(F.array(*((F.col("n")[at] + 1) / F.lit(float(whole[at] + n)) for at in range(n))))
            .alias("agreeing"),
        )
    )
    fused = F.zip_with(F.zip_with("scores", "prior", lambda s, p: s + F.log(p)), "agreeing", lambda s, p: s + F.log(p))
    best = F.array_max("fused")
    judged = (
        rows.join(hosts, "host", "left").join(agreeing, "declared", "left").withColumn("fused", fused)
        .withColumn("at", F.array_position("fused", best).cast("int"))
        .withColumn("probability", 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("fused"))))
    )
    names = F.array(*(F.lit(name) for name in languages))
    return judged.withColumns(
        {
            "language": F.get(names, F.col("at") - 1),
            "text_language": F.get(names, F.col("by_text").cast("int")),
            "kept": F.coalesce(F.col("probability") >= LEAST_PROBABILITY, F.lit(False)),
        }
    )


def document_evidence(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents with their declared language and source as evidence."""
    return docs.select(id_col, "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages with their markup's ``lang`` and their URL's host as evidence."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>"
    return pages.select(
        "page_id",
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
        F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)).alias("host"),
    )


def keep_identified(docs: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """The rows of ``docs`` whose language could be told, with all their columns."""
    # Own names for the columns, which may be called like those of the evidence.
    own = [f"_{at}" for at in range(len(docs.columns))]
    evidence = docs.toDF(*own).select("*", *(F.col(own[docs.columns.index(c)]).alias(name) for c, name in (("text", "text"), ("lang", "declared"), ("source", "host"))))
    judged = _judged(evidence, [F.col(c) for c in own], text_model(docs, languages), languages)
    return judged.where("kept").select(*(F.col(c).alias(name) for c, name in zip(own, docs.columns)))
