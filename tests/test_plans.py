from __future__ import annotations

import contextlib
import io

import pytest
from cardwatch.plans import evaluation, feedback, messaging, monitoring, profiling
from cardwatch.plans.common import confirmations, prediction_log

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    profiling.profile_transactions, profiling.describe_categorical, profiling.card_activity_summary,
    evaluation.binary_metrics, evaluation.roc_curve, feedback.accuracy_over_time,
    monitoring.dataset_drift, monitoring.drift_histograms, monitoring.data_stability_check,
    messaging.decode_transaction_messages, messaging.message_rejects, messaging.request_rows_named,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan]
