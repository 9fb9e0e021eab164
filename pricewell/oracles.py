"""Expected-result SQL by job name: every upper-case constant of the expected SQL module."""

from __future__ import annotations

from pricewell.plans import expected_sql


def all_sql() -> dict[str, str]:
    fragments = {"DEC", "AS_OF", "CUTOFF", "SHOP", "TOP", "ACTIVE", "MISSING", "PRICE", "RECENT",
                 "REPORT", "AVG_FEATURES", "FEATURES_AVERAGED_ROWS", "LEGACY_SCALED",
                 "PRICE_CHANGES", "STATS", "STANDARDIZED", "FEATURES", "TRAINING"}
    return {name.lower(): value for name, value in vars(expected_sql).items()
            if name.isupper() and name not in fragments and isinstance(value, str)}
