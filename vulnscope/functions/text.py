"""Text cleaning and alias resolution over JSON bodies held as variants."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space removed at both ends of every text field: Unicode White_Space
# plus the four ASCII separators (0x1C-0x1F), the set a Unicode-aware strip uses.
WHITE_SPACE = "".join(
    map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def first_filled(*texts: Column) -> Column:
    """The first text that is neither null nor empty.

    Each text is computed once.  ``coalesce`` and ``nullif`` compute a text again to
    return it, and nested in one another they multiply that.
    """
    return F.try_element_at(F.filter(F.array(*texts), lambda text: text != ""), F.lit(1))


def clean_text(col: Column) -> Column:
    """Strip, then turn blank text into null."""
    return first_filled(strip_ws(col))


def field_path(*keys: str) -> str:
    return "$" + "".join(f".{k}" for k in keys)


def variant_text(v: Column, *keys: str) -> Column:
    """The value at ``keys`` rendered as text; objects and lists render as JSON."""
    return F.try_variant_get(v, field_path(*keys), "string")


def record_text(record: Column, *keys: str) -> Column:
    """The text at ``keys`` of a struct that was read from a variant."""
    for key in keys:
        record = record[key]
    return record


def first_alias(
    v: Column, aliases: Sequence[str], prefix: Sequence[str] = (), read: Callable[..., Column] = variant_text
) -> Column:
    """First alias whose value is neither null nor empty text, as raw text.

    The alias is chosen before cleaning, so a blank first alias hides a good
    second one.  ``v`` is a variant, or with ``read=record_text`` a struct of texts.
    """
    texts = [read(v, *prefix, a) for a in aliases]
    if read is record_text:  # fields of a struct cost nothing to read again
        return F.coalesce(*[F.when(text != "", text) for text in texts])
    return first_filled(*texts)


def first_clean(
    v: Column, aliases: Sequence[str], prefix: Sequence[str] = (), read: Callable[..., Column] = variant_text
) -> Column:
    """First non-empty alias, stripped, blank as null."""
    return clean_text(first_alias(v, aliases, prefix, read))


def variant_int(v: Column, *keys: str) -> Column:
    """Integer or integer text; JSON fractions truncate; other text is null."""
    return F.try_variant_get(v, field_path(*keys), "int")


def is_json_object(body: Column, v: Column) -> Column:
    """True when ``body`` parsed and is a JSON object (not null, number, list or string)."""
    return v.isNotNull() & body.rlike(r"^\s*\{")


def with_parsed_json(df: DataFrame, text: str = "body", name: str = "v") -> DataFrame:
    """``df`` plus ``name``: the JSON text in column ``text`` parsed into a
    variant, null when it does not parse.

    The variant comes out of a one-element ``explode``.  Predicates on it are
    not pushed below a generator, so each body is parsed once per row; a plain
    projection lets a filter on several fields inline the parse into every
    reference.
    """
    return df.select("*", F.explode(F.array(F.try_parse_json(F.col(text)))).alias(name))
