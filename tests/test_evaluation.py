import pytest

from headway.functions.stats import approx_quantile


def _nearest(position, allowed):
    """The allowed distance from a rank position; a neighbouring rank if no rank is that near."""
    return allowed if abs(position - round(position)) <= allowed else 1


def test_approx_quantile_takes_an_allowed_rank_in_every_group_size(spark):
    rows = spark.range(1, 401).selectExpr("id as n", "explode(sequence(0L, id - 1)) as v")
    aggs = {p: approx_quantile("v", p, 10_000).alias(f"q{k}") for k, p in enumerate((0.25, 0.5, 0.75, 0.95))}
    for row in rows.groupBy("n").agg(*aggs.values()).collect():
        for p, rank in zip(aggs, row[1:], strict=True):
            assert abs(rank - p * (row.n - 1)) <= _nearest(p * (row.n - 1), 0.001 * row.n)
