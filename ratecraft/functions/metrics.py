"""Error metrics, rounding and the Pearson formula as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def squared_error(prediction: Column, label: Column) -> Column:
    diff = prediction - label
    return diff * diff


def rmse(prediction: Column, label: Column) -> Column:
    """Aggregate: root mean squared error of ``prediction`` against ``label``."""
    return F.sqrt(F.avg(squared_error(prediction, label)))


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round to ``decimals`` places, halves to the even neighbour (3.125 -> 3.12)."""
    scale = float(10**decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from integer co-rating sums.

    ``num = n*sxy - sx*sy``; the similarity is 0 when ``num`` is 0, which also
    covers a side that is constant over the co-raters.  Products are taken in
    38-digit decimals so they stay exact for pairs with billions of
    co-ratings, then the ratio is taken in double.
    """
    n_, sx_, sy_ = n.cast(_EXACT), sx.cast(_EXACT), sy.cast(_EXACT)
    num = n_ * sxy.cast(_EXACT) - sx_ * sy_
    var_x = (n_ * sxx.cast(_EXACT) - sx_ * sx_).cast("double")
    var_y = (n_ * syy.cast(_EXACT) - sy_ * sy_).cast("double")
    return F.when(num == 0, F.lit(0.0)).otherwise(num.cast("double") / F.sqrt(var_x * var_y))
