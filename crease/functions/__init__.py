"""Column-level helpers: rounding and ratios, name normalisation, filters, metric aggregates."""
from crease.functions.names import normalize_columns, normalized_name, sentinel_to_null
from crease.functions.numeric import exact_ratio2, percentage, ratio, round2

__all__ = [
    "exact_ratio2",
    "normalized_name",
    "percentage",
    "ratio",
    "round2",
    "sentinel_to_null",
]
