"""Risk-acceptance deadline search in a finding's nested SLA fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnscope.config import LOCAL_UTC_OFFSET_MINUTES
from vulnscope.functions.text import strip_ws
from vulnscope.functions.times import iso_pad, iso_prepared_to_local

# Top-level fields searched, in order.
SLA_ROOTS = ("sla", "deadline", "dueDate", "due_date")

# Keys searched depth-first inside an object, in order.
SLA_KEYS = (
    "deadline", "dueDate", "due_date", "dueAt", "due_at",
    "endDate", "end_date", "endAt", "end_at",
    "expiresAt", "expires_at", "expiredAt", "expired_at",
    "date", "value",
)

# At most this many keys below a root are searched.
SLA_MAX_DEPTH = 3


def _node(value: Column, depth: int | Column) -> Column:
    d = depth if isinstance(depth, Column) else F.lit(depth)
    return F.struct(value.alias("v"), d.alias("d"))


def _expander(keys: Column, level: int):
    """Lambda replacing an object node of depth ``level`` by itself and its children."""

    def expand(n: Column) -> Column:
        obj = F.try_variant_get(n["v"], "$", "map<string,variant>")
        children = F.filter(
            F.transform(keys, lambda k: _node(F.try_element_at(obj, k), level + 1)),
            lambda c: c["v"].isNotNull(),
        )
        return F.when((n["d"] == level) & obj.isNotNull(), F.concat(F.array(n), children)).otherwise(F.array(n))

    return expand


def sla_deadline(v: Column, offset_minutes: int = LOCAL_UTC_OFFSET_MINUTES) -> Column:
    """First parseable time in a depth-first search of the SLA roots.

    The search tree is unrolled level by level: each round replaces every
    object node of the current depth by itself followed by its children in
    key order, which keeps the depth-first (pre-order) sequence.  Lists are not
    entered.  Text that is not a time is skipped and the search goes on.
    """
    return deadline_below([F.try_variant_get(v, f"$.{r}", "variant") for r in SLA_ROOTS], offset_minutes)


def deadline_below(roots: list[Column], offset_minutes: int = LOCAL_UTC_OFFSET_MINUTES) -> Column:
    """:func:`sla_deadline` for roots that were read before.  Few findings have any;
    the others are not searched."""
    nodes = F.filter(F.array(*[_node(root, 0) for root in roots]), lambda n: n["v"].isNotNull())
    keys = F.array(*[F.lit(k) for k in SLA_KEYS])
    for level in range(SLA_MAX_DEPTH):
        nodes = F.flatten(F.transform(nodes, _expander(keys, level)))
    # One transform per step, as each step reads its input several times.
    texts = F.transform(F.transform(nodes, lambda n: strip_ws(F.try_variant_get(n["v"], "$", "string"))), iso_pad)
    parsed = F.filter(F.transform(texts, lambda t: iso_prepared_to_local(t, offset_minutes)), lambda t: t.isNotNull())
    return F.when(F.coalesce(*roots).isNotNull(), F.try_element_at(parsed, F.lit(1)))
