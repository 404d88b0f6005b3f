"""Least squares over all rows at once, with a constant of its own for every group.

Taking each group's means off all values removes the constants. What is left of a group are a few
sums, so rows are aggregated where they lie, and a group's share of all rows doesn't matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inputs whose determinant is below this share of its greatest value depend on each other.
DEPENDENT = 1e-12


def group_moments(rows: DataFrame, group: Sequence[str], target: Column, first: Column,
                  second: Column) -> DataFrame:
    """Per group, the means of the target and the two inputs, and the sums of the products of
    their distances from these means."""
    n = F.count("*")
    return rows.groupBy(*group).agg(
        F.avg(target).alias("mean"), F.avg(first).alias("mean_1"), F.avg(second).alias("mean_2"),
        (n * F.var_pop(first)).alias("s11"), (n * F.var_pop(second)).alias("s22"),
        (n * F.covar_pop(first, second)).alias("s12"), (n * F.covar_pop(first, target)).alias("s1"),
        (n * F.covar_pop(second, target)).alias("s2"))


def slopes(moments: DataFrame) -> Column:
    """The two inputs' slopes (fields ``first`` and ``second``) that fit all groups best. If several
    are equally good, the smallest are taken, which are 0 where an input never varies in a group."""
    total = moments.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("s11", "s22", "s12", "s1", "s2")])
    s11, s22, s12, s1, s2 = (F.col(c) for c in ("s11", "s22", "s12", "s1", "s2"))
    det = s11 * s22 - s12 * s12

    def slope(own: Column, own_product: Column, other_product: Column) -> Column:
        return (F.when(det > DEPENDENT * s11 * s22, (own_product * own - other_product * s12) / det)
                .when(s11 + s22 > 0, own_product / (s11 + s22)).otherwise(0.0))

    return total.select(F.struct(slope(s22, s1, s2).alias("first"), slope(s11, s2, s1).alias("second"))).scalar()
