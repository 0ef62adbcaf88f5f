"""Random forests that are grown in parts."""

from __future__ import annotations

import random

from kestrel.ml.forest import forest_predictions


def _predicted(rows, **settings):
    found = forest_predictions(rows, "k", "y", ["a", "b", "c"], "test", 3, num_trees=5, max_depth=9, **settings)
    return sorted(tuple(r) for r in found.collect())


def test_parts_of_a_forest_make_the_trees_that_one_task_would_grow(spark):
    rnd = random.Random(3)
    points = [(rnd.random(), rnd.randrange(6), rnd.random()) for _ in range(3000)]
    rows = [(i, a, b, c, int(a > 0.5) + int(b > 2 and c > 0.3), i % 4 == 0) for i, (a, b, c) in enumerate(points)]
    table = spark.createDataFrame(rows + rows[:8], "k long, a double, b int, c double, y int, test boolean")
    whole = _predicted(table)
    assert _predicted(table.repartition(5), rows_together=60) == whole
    assert [r[:2] for r in whole] == sorted((r[0], r[4]) for r in rows + rows[:8] if r[5])
    assert sum(y == p for _, y, p in whole) > 0.93 * len(whole)


def test_a_forest_without_rows_to_learn_from_or_to_predict(spark):
    schema = "k long, a double, b int, c double, y int, test boolean"
    assert _predicted(spark.createDataFrame([(1, 0.5, 1, 0.5, 1, False)], schema)) == []
    assert len(_predicted(spark.createDataFrame([(1, 0.5, 1, 0.5, 1, True)], schema))) == 1
