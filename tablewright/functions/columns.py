"""Column expressions shared by the modelling operators.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation. Several exist only to pin down semantics where
Spark's defaults differ from what the models need: NULL-tolerant array
concatenation, Sunday-based weekdays, JSON objects that keep NULL fields and
32-bit masks held in 64-bit longs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Scoring tiers by points per game: strictly above each bound, first match wins.
SCORING_TIERS: tuple[tuple[float, str], ...] = ((20, "star"), (15, "good"), (10, "average"))
SCORING_DEFAULT = "bad"
SCORING_LABELS = ("star", "good", "average", "bad")

# Referrer channel rules after the site's own hosts: (LIKE pattern, channel).
SOCIAL_RULES: tuple[tuple[str, str], ...] = (
    ("%t.co%", "Twitter"),
    ("%linkedin", "Linkedin"),
    ("%instagram%", "Instagram"),
)
# The same rules with Twitter matched by its newer short host.
SOCIAL_RULES_ALT: tuple[tuple[str, str], ...] = (
    ("%x.co%", "Twitter"),
    ("%linkedin", "Linkedin"),
    ("%instagram%", "Instagram"),
)

# The seven leftmost bits of a 32-bit activity mask: the last seven days.
WEEK_BITS = 0xFE000000
LOW_32_BITS = 0xFFFFFFFF


def scoring_class(
    pts: Column | str,
    tiers: Sequence[tuple[float, str]] = SCORING_TIERS,
    default: str = SCORING_DEFAULT,
) -> Column:
    """Tier label: the first bound that ``pts`` strictly exceeds; NULL gets ``default``."""
    value = F.col(pts) if isinstance(pts, str) else pts
    expr = None
    for bound, label in tiers:
        cond = value > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def channel_rules(
    own_markers: Sequence[str], social: Sequence[tuple[str, str]] = SOCIAL_RULES
) -> list[tuple[str, str]]:
    """Ordered LIKE rules: the site's own hosts first, then the social networks."""
    return [(f"%{m}%", "On Site") for m in own_markers] + list(social)


def referrer_channel(referrer: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Marketing channel of a referrer: first matching LIKE rule, NULL is Direct."""
    ref = F.col(referrer) if isinstance(referrer, str) else referrer
    expr = None
    for pattern, label in rules:
        cond = ref.like(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    direct = ref.isNull()
    expr = F.when(direct, F.lit("Direct")) if expr is None else expr.when(direct, F.lit("Direct"))
    return expr.otherwise(F.lit("Other"))


def minutes_played(text: Column | str, literal: bool = False) -> Column:
    """Minutes from ``m:ss`` text as a double.

    ``m`` alone gives ``m``; ``m:s`` gives ``m + s/60`` (``12:30`` is 12.5).
    Anything else (empty, ``-``, ``34:``, ``12.5``) is NULL. With
    ``literal=True`` the seconds are added undivided (``12:30`` gives 42).
    """
    t = F.col(text) if isinstance(text, str) else text
    minutes = F.regexp_extract(t, r"^([0-9]+)(:([0-9]+))?$", 1)
    seconds = F.regexp_extract(t, r"^([0-9]+):([0-9]+)$", 2)
    divisor = 1.0 if literal else 60.0
    whole = minutes.cast("double")
    return (
        F.when(t.rlike(r"^[0-9]+:[0-9]+$"), whole + seconds.cast("double") / F.lit(divisor))
        .when(t.rlike(r"^[0-9]+$"), whole)
        .otherwise(F.lit(None).cast("double"))
    )


def has_token(text: Column | str, token: str) -> Column:
    """True when ``text`` contains ``token`` (case-sensitive); NULL text is False."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.instr(t, token) > 0, F.lit(False))


def ratio_unit_guard(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, with a zero denominator replaced by 1."""
    den = F.when(denominator == 0, F.lit(1.0)).otherwise(denominator.cast("double"))
    return numerator.cast("double") / den


def json_object(**fields: Column) -> Column:
    """JSON object text that keeps NULL fields as JSON null."""
    return F.to_json(
        F.struct(*[col.alias(name) for name, col in fields.items()]),
        {"ignoreNullFields": "false"},
    )


def json_text(doc: Column | str, key: str) -> Column:
    """A top-level field of a JSON object as text; NULL when missing or JSON null."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.get_json_object(d, f"$.{key}")


def sunday_dow(date: Column | str) -> Column:
    """Day of week with Sunday 0 to Saturday 6."""
    d = F.col(date) if isinstance(date, str) else date
    return F.dayofweek(d) - 1


def bits32(mask: Column | str) -> Column:
    """The low 32 bits of a long as a 32-character '0'/'1' string, high bit first."""
    m = F.col(mask) if isinstance(mask, str) else mask
    return F.lpad(F.bin(m.bitwiseAND(F.lit(LOW_32_BITS))), 32, "0")


def bit_at(position: Column) -> Column:
    """``1 << position`` as a long (position may vary per row)."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def empty_array(element_type: DataType | str) -> Column:
    """A typed empty array."""
    type_name = element_type if isinstance(element_type, str) else element_type.simpleString()
    return F.array().cast(f"array<{type_name}>")


def concat_arrays(left: Column, right: Column, element_type: DataType | str) -> Column:
    """Array concatenation where a NULL side counts as empty."""
    empty = empty_array(element_type)
    return F.concat(F.coalesce(left, empty), F.coalesce(right, empty))


def last_element(arr: Column | str) -> Column:
    """Last element of an array, NULL when empty or NULL."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.try_element_at(a, F.lit(-1))


def first_element(arr: Column | str) -> Column:
    """First element of an array, NULL when empty or NULL."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.try_element_at(a, F.lit(1))
