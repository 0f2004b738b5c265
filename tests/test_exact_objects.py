"""Which texts count as one JSON object, and what is read from them. All texts are made up."""

from pyspark.sql import functions as F

from reportflow.functions.jsonx import get_member, member, parse_object
from reportflow.functions.payload import serialize_typed
from reportflow.functions.text import is_blank

REFUSED = ['{"a":1}] {}', '{"a":1}]', '{"a":1} x', '{"a":1},{"a":2}', '{"a":1},', "{,}", "{ ,}", "[]", '[{"a":1}]', "null", "1", "", '{"a":1', '{"a":"x', "{'a':'x", None]
READ = {'{"a":"x,}y",}': "x,}y", '{"a":"x,}y"}': "x,}y", "{'a':'x,}y' , }": "x,}y", '{a:"1"} \n': "1", '{"a":"\\",}","b":{"c":1,},}': '",}', '{"a":"__end"}': "__end"}


def test_only_whole_objects_are_read(spark):
    rows = spark.createDataFrame([(t,) for t in [*REFUSED, *READ]], "text string")
    found = rows.select("text", F.inline(F.array(F.struct(parse_object(F.col("text")).alias("m"))))).select("text", F.try_variant_get(member(F.col("m"), "a"), "$", "string").alias("a"), F.col("m").isNotNull().alias("ok"))
    assert {r.text: r.a for r in found.collect() if r.ok} == READ


def test_only_json_white_space_is_blank(spark):
    rows = spark.createDataFrame([(t,) for t in (" \t\r\n", "", " ", "\u0085", "  ")], "text string")
    assert [r[0] for r in rows.select(is_blank(F.col("text"))).collect()] == [True, True, False, False, False]


def test_values_that_do_not_fit_a_number_field_are_null(spark):
    texts = ['{"score":%s,"accounts":[{"balance":%s,"overdue_months":%s}]}' % (v, v, v) for v in ("true", '"700"', "700.9", "700")]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(F.parse_json("text").alias("doc"))
    typed = rows.select(F.parse_json(serialize_typed(F.col("doc"))).alias("d"))
    account = F.try_variant_get("d", "$.accounts[0].overdue_months", "int")
    got = typed.select(F.try_variant_get(get_member(F.col("d"), "score"), "$", "int"), account, F.try_variant_get("d", "$.accounts[0].balance", "double")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (None, None, None), (None, None, 700.9), (700, 700, 700.0)]
