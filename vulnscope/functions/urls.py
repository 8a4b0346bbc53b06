"""Finding links: own URL fields first, else a configured template."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnscope.functions.text import clean_text, first_alias, variant_text

# URL fields of a finding, in priority order.
URL_ALIASES = ("url", "webUrl", "web_url", "link", "issueUrl", "issue_url")


def template_parts(template: str | None) -> list[str | None] | None:
    """Split a ``{issue_id}`` template into literal text and id slots (None).

    Returns None for an empty template, unbalanced braces or any other field.
    """
    if not template:
        return None
    parts: list[str | None] = []
    try:
        for literal, field, spec, conversion in string.Formatter().parse(template):
            if literal:
                parts.append(literal)
            if field is None:
                continue
            if field != "issue_id" or spec or conversion not in (None, "s"):
                return None
            parts.append(None)
    except ValueError:
        return None
    return parts


def filled_template(template: str | None, issue_id: Column) -> Column:
    parts = template_parts(template)
    if parts is None:
        return F.lit(None).cast("string")
    return F.concat(*[issue_id if p is None else F.lit(p) for p in parts])


def issue_url(v: Column, issue_id: Column, template: str | None, read: Callable[..., Column] = variant_text) -> Column:
    """The first URL alias, stripped; a blank one gives null and skips the template."""
    chosen = first_alias(v, URL_ALIASES, read=read)
    if template_parts(template) is None:
        return clean_text(chosen)
    return F.when(chosen.isNotNull(), clean_text(chosen)).otherwise(filled_template(template, issue_id))
