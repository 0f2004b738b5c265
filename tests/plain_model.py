"""A plain-Python model of the envelope rules, used as a brute-force check of the Spark jobs.

It reads JSON leniently the way the producers write it: single-quoted or unquoted member
names, single-quoted strings, a trailing comma before a closing brace, repeated names keeping
their last value. It is slow and only meant for the small tables of the tests.
"""

from __future__ import annotations

import hashlib
import re

_SPACE = " \t\r\n"
_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
_NAME = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")


class Bad(Exception):
    pass


class _Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def space(self):
        while self.i < len(self.s) and self.s[self.i] in _SPACE:
            self.i += 1

    def peek(self):
        self.space()
        return self.s[self.i] if self.i < len(self.s) else ""

    def string(self):
        quote = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("unterminated")
            c = self.s[self.i]
            if c == quote:
                self.i += 1
                return "".join(out)
            if c == "\\":
                self.i += 1
                e = self.s[self.i] if self.i < len(self.s) else ""
                table = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
                if e in table:
                    out.append(table[e])
                    self.i += 1
                elif e == "u":
                    code = int(self.s[self.i + 1 : self.i + 5], 16)
                    self.i += 5
                    if 0xD800 <= code < 0xDC00 and self.s[self.i : self.i + 2] == "\\u":
                        low = int(self.s[self.i + 2 : self.i + 6], 16)
                        code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                        self.i += 6
                    out.append(chr(code))
                else:
                    raise Bad("escape")
                continue
            if ord(c) < 0x20:
                raise Bad("control")
            out.append(c)
            self.i += 1

    def value(self):
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string()
        for word, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        m = _NUMBER.match(self.s, self.i)
        if m and m.group(0) not in ("-",):
            self.i = m.end()
            text = m.group(0)
            return Num(text)
        raise Bad("value")

    def obj(self):
        self.i += 1
        out = {}
        if self.peek() == "}":
            self.i += 1
            return out
        while True:
            c = self.peek()
            if c in "\"'":
                name = self.string()
            else:
                m = _NAME.match(self.s, self.i)
                if not m:
                    raise Bad("name")
                name = m.group(0)
                self.i = m.end()
            if self.peek() != ":":
                raise Bad("colon")
            self.i += 1
            val = self.value()
            out.pop(name, None)
            out[name] = val
            c = self.peek()
            if c == ",":
                self.i += 1
                if self.peek() == "}":
                    self.i += 1
                    return out
                continue
            if c == "}":
                self.i += 1
                return out
            raise Bad("object")

    def arr(self):
        self.i += 1
        out = []
        if self.peek() == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            c = self.peek()
            if c == ",":
                self.i += 1
                continue
            if c == "]":
                self.i += 1
                return out
            raise Bad("array")


class Num(str):
    """A JSON number, kept as written."""


def read_object(text: str | None):
    """The document if ``text`` is exactly one JSON object, else None."""
    if text is None:
        return None
    if text.startswith("﻿"):
        text = text[1:]
    r = _Reader(text)
    try:
        if r.peek() != "{":
            return None
        doc = r.obj()
        r.space()
        return doc if r.i == len(text) else None
    except (Bad, IndexError, ValueError):
        return None


def _ci(doc: dict, name: str):
    """(present, value) for a member matched case-insensitively, last match winning."""
    hit = (False, None)
    for k, v in doc.items():
        if k.lower() == name:
            hit = (True, v)
    return hit


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return v
    return to_json(v)


def to_json(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        import json

        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(to_json(x) for x in v) + "]"
    return "{" + ",".join(to_json(str(k)) + ":" + to_json(x) for k, x in v.items()) + "}"


def parse(text: str | None) -> dict:
    """Envelope fields, reject reason and payload of one decoded message value."""
    out = {"id_card": None, "type": None, "business_number": None, "tenant_id": None, "reject_reason": None, "ex_data": None, "has_ex": False}
    body = text[1:] if text is not None and text.startswith("﻿") else text
    if body is None or re.fullmatch(r"[ \t\r\n]*", body):
        out["reject_reason"] = "empty"
        return out
    doc = read_object(text)
    if doc is None:
        out["reject_reason"] = "malformed"
        return out
    present, content = _ci(doc, "content")
    if present and content is not None and not isinstance(content, dict):
        out["reject_reason"] = "malformed"
        return out
    for f in ("id_card", "type", "business_number", "tenant_id"):
        out[f] = as_text(_ci(doc, f)[1])
    if not present or content is None:
        out["reject_reason"] = "missing_content"
        return out
    out["has_ex"], out["ex_data"] = _ci(content, "ex_data")
    return out


def composite(*parts) -> str:
    return "|".join("null" if p is None else p for p in parts)


def row_key(key: str) -> str:
    return hashlib.md5(key.encode("utf-8")).hexdigest()[8:24]
