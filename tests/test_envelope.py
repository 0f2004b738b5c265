import pytest
from pyspark.sql import functions as F

from plain_model import parse as plain_parse
from records import parsed as plain_parsed
from reportflow import jobs
from reportflow.functions.jsonx import is_json_object
from reportflow.operators.envelope import parse_messages
from reportflow.session import prepare_session

# Hand-made payloads covering the dialect the producers use (all invented for the test).
CASES = [
    ('{"id_card":"a","content":{}}', None, "a", True),
    ("{}", "missing_content", None, True),
    ('{"id_card":"a","content":null}', "missing_content", "a", True),
    ('{"id_card":"a","content":"x"}', "malformed", None, True),
    ('{"id_card":"a","content":', "malformed", None, False),
    ("null", "malformed", None, False),
    ("[]", "malformed", None, False),
    ("42", "malformed", None, False),
    ('"text"', "malformed", None, False),
    ("{'id_card':'a','content':{}}", None, "a", True),
    ('{id_card:"a",content:{}}', None, "a", True),
    ('{"id_card":"a","content":{},}', None, "a", True),
    ('{"id_card":"a","content":{}} x', "malformed", None, False),
    ('{"id_card":"a","content":{}}}', "malformed", None, False),
    ('{"id_card":"a","content":{}} {"b":1}', "malformed", None, False),
    ('{"id_card":"a","content":{}}]', "malformed", None, False),
    ('{"id_card":"a","content":{}} \n', None, "a", True),
    ('{"id_card":"a","id_card":"b","content":{}}', None, "b", True),
    ('{"id_card":"a","content":{"ex_data":{"k":1,"k":2}}}', None, "a", True),
    ('{"ID_CARD":"a","content":{}}', None, "a", True),
    ('{"id_card":"a","ID_CARD":"b","content":{}}', None, "b", True),
    ('{"id_card":12,"content":{}}', None, "12", True),
    ('{"id_card":" a ","content":{}}', None, " a ", True),
    ('﻿{"id_card":"a","content":{}}', None, "a", True),
    (None, "empty", None, False),
    ("", "empty", None, False),
    (" \t\r\n", "empty", None, False),
    ('{"id_card":"a","content":{"ex_data":null}}', None, "a", True),
]


@pytest.fixture(scope="module")
def hand_parsed(spark):
    prepare_session(spark)
    rows = [(i, v) for i, (v, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, msg_value string")
    out = parse_messages(df).select("i", "reject_reason", "id_card", is_json_object(F.col("msg_value")).alias("is_json"))
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_hand_cases(hand_parsed, i):
    value, reason, id_card, is_json = CASES[i]
    got = hand_parsed[i]
    assert (got.reject_reason, got.id_card, got.is_json) == (reason, id_card, is_json)


def test_plain_model_agrees_on_hand_cases():
    for value, reason, id_card, _ in CASES:
        out = plain_parse(value)
        assert (out["reject_reason"], out["id_card"]) == (reason, id_card), value


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parse_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = plain_parsed(data_dir)
    got = {(r.topic, r.part_id, r.msg_offset): r for r in jobs.parse_messages(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for pos, (_, exp, _) in expected.items():
        row = got[pos]
        for field in ("reject_reason", "id_card", "type", "business_number", "tenant_id"):
            assert getattr(row, field) == exp[field], (pos, field)


def test_valid_plus_rejected_is_every_position(spark, odd):
    n_pos = jobs.parse_messages(spark, odd).count()
    valid = jobs.valid_messages(spark, odd)
    rejected = jobs.rejected_messages(spark, odd)
    assert valid.count() + rejected.count() == n_pos
    assert valid.select("topic", "part_id", "msg_offset").intersect(rejected.select("topic", "part_id", "msg_offset")).count() == 0


def test_decode_keeps_every_record(spark, odd):
    import pyarrow.parquet as pq

    t = pq.read_table(f"{odd}/credit_records.parquet").to_pydict()
    got = jobs.decode_messages(spark, odd).collect()
    assert len(got) == len(t["offset"])
    expected = sorted((None if v is None else v.decode("utf-8", "replace")) or "" for v in t["value"])
    assert sorted(r.msg_value or "" for r in got) == expected


def test_numbers_keep_their_spelling_and_nan_is_not_json(spark):
    # Made up for the test: envelope fields that producers send as numbers.
    long = "12345678901234567890123456789012345678901"
    texts = {
        '{"id_card":1.50,"type":1e3,"business_number":%s,"tenant_id":-0.0,"content":{"type":1001}}' % long: ("1.50", "1e3", long, "-0.0"),
        '{"id_card":"1.50","type":7,"business_number":true,"content":{"id_card":2.50},"ID_CARD":2.5}': ("2.5", "7", "true", None),
        '{"id_card":NaN,"content":{}}': None,
        '{"id_card":"1","content":{"ex_data":{"score":Infinity}}}': None,
    }
    rows = parse_messages(spark.createDataFrame([(t,) for t in texts], "msg_value string")).collect()
    fields = lambda r: (r.id_card, r.type, r.business_number, r.tenant_id)
    assert {r.msg_value: None if r.reject_reason == "malformed" else fields(r) for r in rows} == texts
