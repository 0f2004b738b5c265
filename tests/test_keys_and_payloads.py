import hashlib
import json

from pyspark.sql import functions as F

from plain_model import composite, row_key as plain_row_key, to_json
from records import parsed as plain_parsed
from reportflow import jobs
from reportflow.functions.jsonx import array_size_text, extract_strings, parse_object, member
from reportflow.functions.keys import composite_key, digest, row_key
from reportflow.functions.payload import serialize_typed
from reportflow.session import prepare_session


def test_row_key_examples(spark):
    rows = [("abc", None, None, "3cd24fb0d6963f7d"), ("张三", "loan", "B1", None), (None, "loan", "B1", None), ("null", "loan", "B1", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, want string")
    out = df.select(row_key(F.col("a")).alias("one"), row_key(composite_key("a", "b", "c")).alias("three"), composite_key("a", "b", "c").alias("k")).collect()
    assert out[0].one == "3cd24fb0d6963f7d"
    assert out[1].three == plain_row_key("张三|loan|B1")
    assert out[2].k == "null|loan|B1" and out[2].three == out[3].three


def test_digest_matches_hashlib(spark, odd):
    from records import distinct_messages

    expected = {pos: None if v is None else hashlib.md5(v.encode("utf-8")).hexdigest() for pos, (_, _, v) in distinct_messages(odd).items()}
    got = {(r.topic, r.part_id, r.msg_offset): r.digest for r in jobs.with_digest(spark, odd).collect()}
    assert got == expected
    empty = spark.createDataFrame([("",)], "v string").select(digest(F.col("v"))).first()[0]
    assert empty == "d41d8cd98f00b204e9800998ecf8427e"


def test_row_keys_match_brute_force(spark, odd):
    exp = {
        pos: plain_row_key(composite(p["id_card"], p["type"], p["business_number"]))
        for pos, (_, p, _) in plain_parsed(odd).items()
        if p["reject_reason"] is None
    }
    got = {(r.topic, r.part_id, r.msg_offset): r.row_key for r in jobs.with_row_key(spark, odd).collect()}
    assert got == exp


def _doc(spark, text):
    prepare_session(spark)
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(member(parse_object(F.col("t")), "d").alias("d"))


def test_extract_strings_and_array_sizes(spark):
    # A made-up payload with every JSON type.
    text = '{"d":{"s":"x","n":1.50,"b":true,"z":null,"o":{"b":1, "a":null},"a":[1,null,[2,3]],"e":[],"sa":"[1,2]","a.b":"dot"}}'
    doc = _doc(spark, text)
    keys = ["s", "n", "b", "z", "absent", "o", "a", "e", "sa", "a.b"]
    row = doc.select(*extract_strings(F.col("d"), {k: f"c{i}" for i, k in enumerate(keys)}), *[array_size_text(F.col("d"), k).alias(f"n{i}") for i, k in enumerate(keys)]).first()
    texts = [row[f"c{i}"] for i in range(len(keys))]
    assert texts[:5] == ["x", "1.5", "true", "", ""]
    assert json.loads(texts[5]) == {"b": 1, "a": None}
    assert json.loads(texts[6]) == [1, None, [2, 3]] and texts[7] == "[]" and texts[8] == "[1,2]" and texts[9] == "dot"
    sizes = [row[f"n{i}"] for i in range(len(keys))]
    assert sizes == ["", "", "", "", "", "", "3", "0", "", ""]


def test_typed_serialization(spark):
    # Made-up report payloads for the declared report schema.
    text = '{"d":{"report_no":null,"score":"x","extra":1,"accounts":[null,{"acct_no":null,"balance":2.5}],"inquiries":[null,"2025-01-01"]}}'
    out = json.loads(_doc(spark, text).select(serialize_typed(F.col("d"))).first()[0])
    assert out["report_no"] == "" and out["name"] == "" and out["score"] is None and "extra" not in out
    assert out["accounts"][0] is None
    assert out["accounts"][1] == {"acct_no": "", "org": "", "balance": 2.5, "overdue_months": None, "status": ""}
    assert out["inquiries"] == ["", "2025-01-01"]
    assert _doc(spark, '{"x":1}').select(serialize_typed(F.col("d"))).first()[0] == "null"


def test_report_text_matches_brute_force(spark, odd):
    exp = {}
    for pos, (_, p, _) in plain_parsed(odd, "credit_report_in").items():
        if p["reject_reason"] is None:
            exp[pos] = p["ex_data"]
    got = {(r.topic, r.part_id, r.msg_offset): r.report for r in jobs.report_cells(spark, odd).collect()}
    assert set(got) == set(exp)
    for pos, want in exp.items():
        assert json.loads(got[pos], parse_float=float) == json.loads(to_json(want), parse_float=float), pos
