"""WARC archives by round trip, tool-call linking by example."""

from __future__ import annotations

import hashlib
import json

import pytest

from returnflow.llm import tool_calls, warc


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 400
    pages = [(1, "http://a/?q=é x", big), (2, "http://b/\r\nX: y", big), (9, None, big), (3, "http://c/", "small"),
             (4, "http://d/", "small"), (5, "http://e/", None), (6, "", ""), *((k, "http://f/", f"<b>{k}</b>" * 300) for k in range(20, 60))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "archives")
    written = warc.write_archives(frame, folder)
    (tmp_path / "archives" / "left-behind.warc.zst").write_bytes(b"half an archive")
    found = {r["page_id"]: r for r in warc.read_archives(spark, folder, written).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        revisit = page in (1, 2)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["payload"] == (None if revisit else payload)
    assert warc.write_archives(frame.where("false"), str(tmp_path / "none")).count() == 0


def test_damaged_records_are_refused():
    record = warc.encode_record(1, "http://a/", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.decode_record(record)[-1] == b"payload"
    for bad in (record[:-5], record.replace(b"payload\r", b"paXload\r"), b"HTTP" + record):
        with pytest.raises(ValueError):
            warc.decode_record(bad)


def test_tool_calls_are_linked_and_ordered(spark):
    """Made-up chat turns."""
    def calls(*each):
        return json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in each]})

    def result(i, content):
        return json.dumps({"tool_call_id": i, "content": content})

    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", calls(("b", "add", {"y": {"$result": "a"}, "x": 2.0}), ("a", "add", {"x": 1, "y": 1}))),
            (1, 2, "tool", result("a", 2)), (1, 3, "tool", result("b", {"z": 1, "a": 2})), (1, 4, "tool", result("b", "late")),
            (2, 1, "assistant", calls(("a", "add", {"x": "1", "y": 1}), ("c", "fly", {}), ("d", "add", {"x": 1, "y": {"$result": "e"}}),
                                      ("e", "add", {"x": 1, "y": {"$result": "d"}}), ("f", "add", '{"x":1,"y":2}'))),
            (2, 0, "tool", result("f", "too early")), (3, 0, "assistant", "{broken"), (3, 1, None, None)]
    schema = {"type": "object", "required": ["x", "y"], "properties": {"x": {"type": "number"}, "y": {"type": "integer"}}}
    tools = spark.createDataFrame([("add", json.dumps(schema)), (None, None)], "tool string, schema string")
    found = {(r["conv_id"], r["call_id"]): r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tools).collect()}
    assert {k: r["status"] for k, r in found.items()} == {
        (1, "a"): "linked", (1, "b"): "linked", (2, "a"): "arguments.x is not number", (2, "c"): "unknown tool",
        (2, "d"): "circular", (2, "e"): "circular", (2, "f"): "no result"}
    assert found[1, "a"]["step"] == 0 and found[1, "b"]["step"] == 1
    assert found[1, "b"]["record"] == '{"arguments":{"x":2,"y":{"$result":"a"}},"id":"b","name":"add","result":{"a":2,"z":1}}'


@pytest.mark.parametrize(("schema", "good", "bad"), [
    ({"anyOf": [{"type": "string"}, {"type": "null"}]}, ["a", None], [1]),
    ({"oneOf": [{"minimum": 5}, {"maximum": 7}]}, [4, 8], [6]),
    ({"allOf": [{"minimum": 5}, {"maximum": 7}], "not": {"const": 6}}, [5, 7], [4, 6, 8]),
    ({"$ref": "#/properties/x/$defs/a~1b", "$defs": {}}, ["aa"], ["a", 3]),
    ({"const": 1}, [1, 1.0], [True, "1"]),
    ({"enum": [True, "b"]}, [True, "b"], [1, "c"]),
    ({"pattern": "^[a$]+$"}, ["a$"], ["b", "a\n"]),
    ({"minLength": 2, "maxLength": 3}, ["ab", 7], ["a", "abcd"]),
    ({"minItems": 1, "maxItems": 2, "uniqueItems": True}, [[1], [1, True]], [[], [1, 2, 3], [1, 1.0]]),
    ({"prefixItems": [{"type": "string"}], "items": {"type": "integer"}}, [["a", 1], []], [[1], ["a", "b"]]),
    ({"exclusiveMinimum": 0, "exclusiveMaximum": 1, "multipleOf": 0.1}, [0.3], [0, 1, 0.25]),
    ({"additionalProperties": {"type": "string"}, "patternProperties": {"^n": {"type": "integer"}}},
     [{"a": "b", "n1": 2}], [{"a": 1}, {"n1": "b"}]),
    ({"if": {"type": "string"}}, [], [1]),
    ({"anyOf": [{"contains": {}}, True]}, [], [[1]]),
    ({"$ref": "https://example.org/other.json"}, [], [1]),
    ({"$ref": "#/properties/x"}, [], [1]),
])
def test_arguments_are_checked_by_all_keywords(schema, good, bad):
    if "$defs" in schema:
        schema = schema | {"$defs": {"a/b": {"type": "string", "minLength": 2}}}
    text = json.dumps({"type": "object", "properties": {"x": schema}})
    assert [tool_calls._check({"x": value}, text) for value in good] == [None] * len(good)
    assert all(tool_calls._check({"x": value}, text) for value in bad)
    assert tool_calls._check({"x": {"$result": "a"}}, text) is None or not good


def test_odd_messages_leave_the_other_calls(spark):
    """Made-up messages: half an emoji, deep nesting, a huge number, a repeated identifier, a schema that is not JSON."""
    def call(name: str, arguments: str, tool: str = "look") -> str:
        return f'{{"tool_calls": [{{"id": "{name}", "name": "{tool}", "arguments": {arguments}}}]}}'

    rows = [(1, 0, "assistant", call("a", '{"q": "\\ud83d"}')), (1, 1, "tool", '{"tool_call_id": "a", "content": "\\ud83d ok"}'),
            (1, 2, "assistant", call("b", '{"q": ' + "[" * 1500 + "]" * 1500 + "}")),
            (1, 3, "assistant", call("c", '{"q": ' + "9" * 5000 + "}")), (1, 4, "assistant", call("a", "{}")),
            (1, 5, "assistant", call("d", "{}", "broken")), (1, 6, "assistant", call("e", "[" * 200_000))]
    tools = spark.createDataFrame([("look", '{"type": "object"}'), ("broken", "{")], "tool string, schema string")
    found = {(r["call_id"], r["turn"]): r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tools).collect()}
    assert {k: r["status"] for k, r in found.items()} == {
        ("a", 0): "linked", ("b", 2): "nested too deeply", ("c", 3): "no result", ("a", 4): "repeated identifier",
        ("d", 5): "schema is not JSON"}
    assert found["a", 0]["record"] == '{"arguments":{"q":"�"},"id":"a","name":"look","result":"� ok"}'
