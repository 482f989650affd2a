"""Column expressions used across the operators."""

from tablewright.functions.columns import (
    LOW_32_BITS,
    SCORING_DEFAULT,
    SCORING_LABELS,
    SCORING_TIERS,
    SOCIAL_RULES,
    SOCIAL_RULES_ALT,
    WEEK_BITS,
    bit_at,
    bits32,
    channel_rules,
    concat_arrays,
    empty_array,
    first_element,
    has_token,
    json_object,
    json_text,
    last_element,
    minutes_played,
    ratio_unit_guard,
    referrer_channel,
    scoring_class,
    sunday_dow,
)

__all__ = [
    "LOW_32_BITS",
    "SCORING_DEFAULT",
    "SCORING_LABELS",
    "SCORING_TIERS",
    "SOCIAL_RULES",
    "SOCIAL_RULES_ALT",
    "WEEK_BITS",
    "bit_at",
    "bits32",
    "channel_rules",
    "concat_arrays",
    "empty_array",
    "first_element",
    "has_token",
    "json_object",
    "json_text",
    "last_element",
    "minutes_played",
    "ratio_unit_guard",
    "referrer_channel",
    "scoring_class",
    "sunday_dow",
]
