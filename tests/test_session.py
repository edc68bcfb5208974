from __future__ import annotations

from threading import Barrier

from cardwatch.session import side_by_side


def test_work_runs_at_the_same_time_and_keeps_its_order(spark):
    both = Barrier(2, timeout=60)  # opens only when two are there

    def count(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert side_by_side(spark, [lambda: count(3), lambda: count(5)]) == [3, 5]
    assert side_by_side(spark, []) == []
