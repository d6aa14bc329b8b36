"""Column expressions shared by the jobs."""
from quarry.functions.names import checked_names, name_by_map, name_by_regex, rename_all
from quarry.functions.numbers import (exact_sum, exact_sum_over, exact_sum_state, finish_exact_sum,
                                      lenient_double, merge_exact_sum_state, round_half_up)
from quarry.functions.text import capitalize_first, same_name, strip_all_space, tidy_text

__all__ = [
    "capitalize_first", "checked_names", "exact_sum", "exact_sum_over",
    "exact_sum_state", "finish_exact_sum", "merge_exact_sum_state",
    "lenient_double", "name_by_map", "name_by_regex", "rename_all", "round_half_up",
    "same_name",
    "strip_all_space", "tidy_text",
]
