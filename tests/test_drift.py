"""The fields found in landed documents against a walk with Python's json module."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from airlens.operators.drift import schema_drift
from tests.helpers import as_bag

NAMES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def walk(value, path: str | None = None):
    inside = {}
    if isinstance(value, dict):
        inside = [(k if path is None else f"{path}.{k}", v) for k, v in value.items()]
    elif isinstance(value, list):
        inside = [(f"{path or ''}[]", v) for v in value]
    for at, v in inside:
        yield at, NAMES[type(v)]
        yield from walk(v, at)


def _refuse(name: str):
    raise ValueError(name)


def expected(docs: list[tuple]) -> list[tuple]:
    seen: dict = {}
    for document, poll, at, body in docs:
        try:
            fields = set(walk(json.loads(body, parse_constant=_refuse)))
        except (TypeError, ValueError):
            continue
        for field in fields:
            seen.setdefault((document, *field), {})[poll] = at
    return as_bag([(*key, len(polls), min(polls.values()), max(polls.values())) for key, polls in seen.items()])


def test_any_depth_and_odd_documents(spark):
    deep = "1"
    for _ in range(20):
        deep = '{"a": [' + deep + ', "x", null]}'
    bodies = [
        deep, '{"A": 1, "a": true, "a.b": {"": []}}', "[[1], {}, 2.5e3]", "5", '"text"', "null", None, "", '{"a": 1} x', "{'a': 1}",
        '{"a": 1', '{"a": 1}, {"b": 2}', '{"k": 1, "k": 2}', '{"é\\n": "x"}', "<html></html>",
    ]
    docs = [("d", i, dt.datetime(2026, 1, 1 + i), body) for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(docs + docs[:2], "document string, poll_id long, polled_at timestamp_ntz, body string")
    assert as_bag(schema_drift(frame).collect()) == expected(docs)
    assert schema_drift(frame.limit(0)).collect() == []
