"""Column expressions built only from Spark built-ins, so they stay inside whole-stage codegen."""

from staylake.functions.text import blank_to_null, title_case, trim_spaces, upper_trim
from staylake.functions.predicates import (
    all_true,
    allowed_values,
    any_true,
    date_window,
    not_allowed,
    numeric_range,
    outside_range,
    require_key,
    missing_key,
    not_before,
    within,
)
from staylake.functions.numeric import (
    count_ratio,
    days_between,
    exact_ratio,
    month_start,
    round_half_up,
    safe_divide,
    widen_int,
)
from staylake.functions.categories import default_category, map_synonyms, repair_nights
from staylake.functions.audit import audit_message, row_to_json, run_id_now

__all__ = [
    "all_true",
    "allowed_values",
    "any_true",
    "audit_message",
    "blank_to_null",
    "count_ratio",
    "date_window",
    "days_between",
    "default_category",
    "exact_ratio",
    "map_synonyms",
    "missing_key",
    "month_start",
    "not_allowed",
    "not_before",
    "numeric_range",
    "outside_range",
    "repair_nights",
    "require_key",
    "round_half_up",
    "row_to_json",
    "run_id_now",
    "safe_divide",
    "title_case",
    "trim_spaces",
    "upper_trim",
    "widen_int",
    "within",
]
