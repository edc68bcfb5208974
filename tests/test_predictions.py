from __future__ import annotations

import json
import os

from cardwatch.schema import PREDICTION_LOG_SCHEMA
from cardwatch.streaming import predictions

FIELDS = [(f.name, f.dataType.simpleString()) for f in PREDICTION_LOG_SCHEMA.fields]


def typed(kind, cell):
    if cell is None or kind == "string":
        return cell
    return float(cell) if kind == "double" else int(str(cell).removesuffix(".0"))


def expected(records) -> dict[str, tuple]:
    best = {}
    for r in records:
        try:
            value = json.loads(r.value or "")
        except ValueError:
            continue
        for index, trans_num in (value.get("trans_num") or {}).items():
            order = (r.broker_time, r.msg_partition, r.msg_offset, int(index))
            if trans_num is not None and (trans_num not in best or order < best[trans_num][0]):
                row = tuple(typed(k, (value.get(n) or {}).get(index)) for n, k in FIELDS)
                best[trans_num] = order, (*row, r.msg_partition, r.msg_offset)
    return {k: row for k, (_, row) in best.items()}


def test_each_transaction_is_stored_once(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        records = spark.read.parquet(os.path.join(d, "prediction_messages.parquet")).collect()
        got = predictions.store_predictions_from_topic(spark, d).collect()
        want = expected(records)
        assert len(got) == len(want) and {r.trans_num: tuple(r) for r in got} == want
