"""Projection that later filters and projections cannot be pushed through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Project `exprs` so that later expressions and filters stay above this point.

    Catalyst substitutes projected expressions into later filters and pushes
    them down, and inlines a projected value into each of its uses; an
    expensive expression (a parse, a regular-expression split) would then run
    once per use, and a filter on it could land below a shuffle where the
    scan has few tasks. Inlining a one-element array of structs is a
    generator, which predicates and projections are not pushed through, so
    the expressions run once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
