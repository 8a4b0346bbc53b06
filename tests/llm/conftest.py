"""Small made-up documents that the corpus tests share."""

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, id string, count int, entries int"


def made_up_texts() -> list[str | None]:
    """Random words, near and exact copies, a long text, junk and odd white space."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(12, 150))) for _ in range(40)]
    for at in range(12):
        copy = texts[at].split()
        copy[len(copy) // 2 :: 40] = ["changed"] * len(copy[len(copy) // 2 :: 40])
        texts += [" ".join(copy), texts[at].upper()]
    texts += [" ".join(rng.choices(words, k=9000)), "one two three four five " * 8, "a b  c\x0bd\n\n d", "x", "", " \n ", None]
    return texts + ["line one here\nline one here\n\nother"] * 2


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "site", "x", 1, 2) for i, t in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)
