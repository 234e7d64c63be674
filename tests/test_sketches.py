import bisect
import random

import pytest

from lakemill.operators import sketches


@pytest.fixture(scope="module")
def batches(spark):
    rng = random.Random(1)
    parts = [[rng.choice([7.5, rng.gauss(20, 9)]) for _ in range(20_000)], [rng.uniform(0, 100) for _ in range(9_000)], []]
    tables = [spark.createDataFrame([(v,) for v in [*part, None]], "v double").agg(sketches.quantile_sketch("v").alias("sketch")) for part in parts]
    return sorted(sum(parts, [])), tables[0].union(tables[1]).union(tables[2])


def test_merged_sketches_give_quantiles_of_all_batches(batches):
    values, stored = batches
    for p, q in zip((0.1, 0.25, 0.75), sketches.merged_quantiles(stored, (0.1, 0.25, 0.75))):
        assert bisect.bisect_left(values, q) / len(values) - 0.003 <= p <= bisect.bisect_right(values, q) / len(values) + 0.003


@pytest.mark.parametrize("moved", [-0.03, -0.015, -0.005, 0, 0.005, 0.015, 0.03])
def test_values_hold_while_their_ranks_are_close(batches, moved):
    values, stored = batches
    used = [values[int((p + moved) * len(values))] for p in (0.5, 0.75)]
    assert sketches.quantiles_hold(stored, used, (0.5, 0.75), 0.01) == (abs(moved) < 0.01)


def test_no_values(batches):
    none = batches[1].where("false")
    assert sketches.merged_quantiles(none, (0.5,)) is None and not sketches.quantiles_hold(none, [1.0], (0.5,), 0.01)
