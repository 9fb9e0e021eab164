"""Column -> Column rules, all built from Spark's native expressions."""

from pricewell.functions.scalars import (
    bound_to_band,
    clamp,
    clip_unit,
    cost_from_margin,
    elapsed_fraction,
    micros_between,
    nan_to_null,
    parse_legacy_time,
    plain_decimal,
    scale_rating,
)

__all__ = ["bound_to_band", "clamp", "clip_unit", "cost_from_margin", "elapsed_fraction",
           "micros_between", "nan_to_null", "parse_legacy_time", "plain_decimal", "scale_rating"]
