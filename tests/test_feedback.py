"""Feeding verdicts back twice must leave the tables as one run does."""

from __future__ import annotations

from cardwatch.plans import common, feedback
from cardwatch.sources.versions import current_version


def test_verdicts_merge_into_the_table_that_is_read(spark, small_dir, tmp_path):
    table, unmatched = f"{tmp_path}/table", f"{tmp_path}/unmatched"
    confirmations = common.confirmations(spark, small_dir)
    feedback.upsert_verdicts(common.prediction_log(spark, small_dir), confirmations, table, unmatched)
    first = current_version(spark, table)
    feedback.upsert_verdicts(first, confirmations, table, unmatched)
    second = current_version(spark, table)
    assert second.inputFiles() != first.inputFiles()
    assert first.count() == common.prediction_log(spark, small_dir).count()
    assert second.select(first.columns).exceptAll(first).count() == first.exceptAll(second.select(first.columns)).count() == 0
    assert second.where("true_value is not null").count() > 0


def test_confirmed_rows_are_appended_once(spark, small_dir, tmp_path):
    tables = [read(spark, small_dir) for read in (common.payments, common.prediction_log, common.confirmations)]
    added = feedback.append_confirmed_rows(*tables, str(tmp_path)).count()
    assert added > 0 and feedback.append_confirmed_rows(*tables, str(tmp_path)).count() == 0
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert rows.count() == rows.select("trans_num").distinct().count() == added
    assert sorted(r.added for r in spark.read.parquet(f"{tmp_path}/additions").collect()) == [0, added]
