"""Banding: map a number onto labelled intervals whose lower edge belongs to the higher band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip distance bucket edges in miles: 0-1, 1-5, 5-10, 10-15, 15+.
DISTANCE_EDGES = (1, 5, 10, 15)

# Passenger age band edges in years and the band names, youngest first.
AGE_BAND_EDGES = (5, 18, 28, 40, 65)
AGE_BAND_LABELS = ("baby", "teenagers", "youth", "adults", "middle-aged", "elderly")


def band(value: Column, edges: Sequence[float], labels: Sequence[object]) -> Column:
    """Label of the interval holding ``value``; ``labels`` has one more entry than ``edges``.

    ``value < edges[0]`` gives ``labels[0]``; an edge value goes to the higher band; null stays null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have exactly one more entry than edges")
    if list(edges) != sorted(edges):
        raise ValueError("edges must ascend")
    expr = F.when(value.isNull(), F.lit(None))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_ordinal(value: Column, edges: Sequence[float]) -> Column:
    """Zero-based band number (0 .. len(edges)) as an int; null stays null."""
    return band(value, edges, list(range(len(edges) + 1))).cast("int")
