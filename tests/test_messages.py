from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

import pytest
from cardwatch.plans import messaging
from oracle import duck


def _payload(value):
    try:
        top = json.loads(value, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    if not isinstance(top, dict) or "data" not in top:
        return None
    data = top["data"]
    if isinstance(data, str):
        try:
            data = json.loads(data, parse_float=Decimal)
        except ValueError:
            return None
    return data if isinstance(data, dict) else None


def _whole(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        d = Decimal(v)
    elif isinstance(v, Decimal):
        d = v
    elif isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
    else:
        return None
    if not d.is_finite() or d != d.to_integral_value() or abs(d) >= 2**63:
        return None
    return int(d)


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


@pytest.fixture(scope="module", params=["mid", "odd"])
def message_dir(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_encode_prediction_messages(spark, mid_dir):
    got = messaging.encode_prediction_messages(spark, mid_dir).collect()
    log = duck(mid_dir, "SELECT DISTINCT * FROM prediction_log")
    assert len(got) == len(log)
    by_key = {r.trans_num: json.loads(r.value) for r in got}
    for rec in log.head(200).to_dict("records"):
        value = by_key[rec["trans_num"]]
        assert list(value) == list(log.columns)
        for c in log.columns:
            cell = value[c]["0"]
            want = rec[c]
            if want is None or (isinstance(want, float) and math.isnan(want)):
                assert cell is None
            elif isinstance(cell, float):
                assert cell == pytest.approx(want, rel=1e-12)
            else:
                assert cell == want
    assert all(r.msg_key == "prediction" for r in got)


def test_dedupe_stream_transactions(spark, mid_dir):
    decoded = messaging.decode_transaction_messages(spark, mid_dir).toPandas()
    want = {}
    for rec in decoded.sort_values(["msg_offset", "row_pos"]).to_dict("records"):
        t = rec["trans_num"]
        if t not in want:
            want[t] = [rec["msg_offset"], rec["row_pos"], 0, set()]
        want[t][2] += 1
        want[t][3].add(rec["msg_offset"])
    got = messaging.dedupe_stream_transactions(spark, mid_dir).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.trans_num]
        assert (r.first_offset, r.first_row_pos, r.copies, r.distinct_offsets) == (w[0], w[1], w[2], len(w[3]))
    assert any(r.copies > 1 for r in got)


REQUEST_ROWS_SQL = """
SELECT request_id, CAST(pos - 1 AS INTEGER) AS row_pos, CAST(len(r) AS INTEGER) AS n_values,
       r[1] AS cc_num, r[2] AS amt, r[3] AS zip, r[4] AS lat, r[5] AS long, r[6] AS city_pop,
       r[7] AS unix_time, r[8] AS merch_lat, r[9] AS merch_long,
       coalesce(len(r) = 9 AND list_count(r) = 9, false) AS valid
FROM (SELECT request_id, unnest(input) AS r, generate_subscripts(input, 1) AS pos FROM score_requests)
"""


def test_request_rows_named(spark, mid_dir, odd_dir):
    from oracle import assert_same

    for d in (mid_dir, odd_dir):
        assert_same(messaging.request_rows_named(spark, d), duck(d, REQUEST_ROWS_SQL))
