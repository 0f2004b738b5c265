"""Generated envelopes in the producers' JSON dialect, checked against the plain-Python model."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plain_model import parse as plain_parse
from reportflow.operators.envelope import parse_messages
from reportflow.session import prepare_session

NAMES = ["id_card", "ID_CARD", "Id_Card", "type", "TYPE", "business_number", "tenant_id", "Tenant_Id", "content", "CONTENT", "extra"]
TEXT = st.text(alphabet=st.sampled_from(list("ab|X 9'\"\\é张\n")), max_size=6)
SCALAR = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), TEXT)


def _json(value, quote):
    if isinstance(value, str):
        body = json.dumps(value, ensure_ascii=False)[1:-1]
        if quote == "'":
            body = body.replace('\\"', '"').replace("'", "\\'")
        return quote + body + quote
    if isinstance(value, dict):
        return "{" + ",".join(_json(k, quote) + ":" + _json(v, quote) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_json(v, quote) for v in value) + "]"
    return json.dumps(value)


@st.composite
def envelope(draw):
    quote = draw(st.sampled_from(['"', "'", ""]))
    members = []
    for _ in range(draw(st.integers(0, 6))):
        name = draw(st.sampled_from(NAMES))
        if name.lower() == "content":
            value = draw(st.one_of(st.none(), TEXT, st.just({}), st.builds(lambda x: {"ex_data": x}, st.one_of(SCALAR, st.dictionaries(st.sampled_from(["k", "s", "K"]), SCALAR, max_size=3)))))
        else:
            value = draw(SCALAR)
        value_quote = '"' if quote == "" else quote
        key = name if quote == "" else _json(name, quote)
        members.append(key + ":" + _json(value, value_quote))
    text = "{" + ",".join(members) + (draw(st.sampled_from(["", ",", " , "])) if members else "") + "}"
    text = draw(st.sampled_from(["", " ", "\n", "﻿"])) + text + draw(st.sampled_from(["", " ", "\r\n", " x", "}", "]"]))
    if draw(st.integers(0, 9)) == 0:
        text = text[: draw(st.integers(0, len(text)))]
    return text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(envelope(), min_size=20, max_size=60))
def test_generated_envelopes_match_model(spark, payloads):
    prepare_session(spark)
    df = spark.createDataFrame(list(enumerate(payloads)), "i int, msg_value string")
    got = {r.i: r for r in parse_messages(df).collect()}
    for i, text in enumerate(payloads):
        want = plain_parse(text)
        row = got[i]
        for field in ("reject_reason", "id_card", "type", "business_number", "tenant_id"):
            assert getattr(row, field) == want[field], (text, field)
