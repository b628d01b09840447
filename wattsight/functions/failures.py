"""Expressions over maintenance records: failure types, product types and health."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Failure-mode flags of a sensor export and the type each one names, in the
# order they are checked: the first flag equal to 1 wins.
FAILURE_FLAGS = [
    ("twf", "Tool Wear Failure"),
    ("hdf", "Heat Dissipation Failure"),
    ("pwf", "Power Failure"),
    ("osf", "Overstrain Failure"),
    ("rnf", "Random Failure"),
]

# Product quality variants the failure model knows, coded alphabetically.
PRODUCT_TYPES = ["H", "L", "M"]

# Dashboard health bands: below 60 Critical, below 80 Moderate, else Good.
HEALTH_BANDS = [(60.0, "Critical"), (80.0, "Moderate")]
TOP_HEALTH_BAND = "Good"


def failure_type_from_flags() -> Column:
    """The first set failure-mode flag's type name, else NULL."""
    expr = None
    for flag, name in FAILURE_FLAGS:
        cond = F.col(flag) == 1
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def normalized_failure_type(failed: Column, failure_type: Column) -> Column:
    """Hand-entered type: NULL unless failed; 'Unspecified' when failed but blank."""
    return (F.when(~failed, F.lit(None).cast("string"))
            .when(failure_type.isNull() | (failure_type == ""), F.lit("Unspecified"))
            .otherwise(failure_type))


def health_band(score: Column) -> Column:
    """'Critical', 'Moderate' or 'Good' of a rounded health score; NULL stays NULL."""
    expr = None
    for upper, name in HEALTH_BANDS:
        cond = score < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(TOP_HEALTH_BAND)))


def health_score(avg_p: Column, max_p: Column) -> Column:
    """0-100 health from mean and peak failure probability, unrounded."""
    return F.lit(100.0) - (avg_p * F.lit(70.0) + max_p * F.lit(30.0))


def known_product_type(product_type: Column) -> Column:
    """True when the type is exactly one the failure model was trained on."""
    return product_type.isin(*PRODUCT_TYPES) & product_type.isNotNull()
