"""Exact round trips of web archives, and tool calls of chats made up for the test."""

import gzip
import json
import os

import pytest

from shelfwise.llm import tool_calls, warc


def test_chunks_round_trip_and_hide_record_starts():
    for payload in (b"", b"x", b"WARC/1.1\r\n" * 5, b"a" * 40 + b"WARC/1.1\r\n", bytes(range(256)) * 9):
        for size in (7, 16, 1000):
            framed = warc.to_chunks(payload, size)
            assert warc.from_chunks(framed) == payload and b"WARC/1.1\r\n" not in framed
    with pytest.raises(ValueError):
        warc.from_chunks(b"5\r\nabc")


def test_archive_round_trip(spark, tmp_dir):
    payloads = [None, b"", b"same", b"same", b"\xff\xfe\x00 not text", b"WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 30,
                "é\r\n\r\n".encode() * 900, b"same"]
    rows = [(n + 1, "http://a/\r\nX: y" if n else None, p) for n, p in enumerate(payloads)]
    rows += [(8, "again", b"same"), (3, "again", b"same"), (5, "other", b"other"), (None, None, b"same"), (None, None, b"new")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html binary")
    warc.write_archive(pages, f"{tmp_dir}/archive", segment_bytes=600)
    records = warc.read_records(spark, f"{tmp_dir}/archive")
    assert records.where("type = 'continuation'").count() > 5
    read = warc.read_archive(spark, f"{tmp_dir}/archive").collect()
    assert len({r["record_id"] for r in read}) == len(rows)
    key = lambda name: name and name.split(":")[2]
    first = {}
    for page, _, payload in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        first.setdefault(payload or b"", "" if page is None else str(page))
    stated = lambda page, payload: ("" if page is None else str(page), len(payload or b""), warc.digest(payload or b""))
    assert sorted((key(r["record_id"]), r["payload_bytes"], r["payload_digest"]) for r in read) == sorted(
        stated(page, payload) for page, _, payload in rows)
    responses = {bytes(r["payload"]): r for r in read if r["type"] == "response"}
    assert {payload: key(r["record_id"]) for payload, r in responses.items()} == first
    named = {r["payload_digest"]: r["record_id"] for r in responses.values()}
    revisits = [r for r in read if r["type"] == "revisit"]
    assert len(revisits) + len(responses) == len(rows)
    assert all(r["refers_to"] == named[r["payload_digest"]] and r["payload"] is None for r in revisits)
    missing = records.where("segment is null or segment <> 2")
    with pytest.raises(Exception, match="segments missing"):
        warc.join_segments(missing).collect()
    warc.write_archive(pages.limit(0), f"{tmp_dir}/none")
    assert warc.read_archive(spark, f"{tmp_dir}/none").count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_archives_written_elsewhere(spark, tmp_dir, packed):
    # Made-up records of version 1.0, one of which holds a whole record, as a page about archives may.
    def record(kind, name, body):
        block = b"HTTP/1.1 200 OK\r\nServer:x\r\n\r\n" + body if kind == "response" else body
        return b"WARC/1.0\r\nWARC-Type: %b\r\nWARC-Target-URI: http://a/WARC/1.0\r\nWARC-Record-ID: <urn:%b>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
            kind.encode(), name.encode(), len(block), block)

    bodies = {"urn:a": b"first", "urn:b": b"see " + record("response", "inner", b"x" * 50) * 3 + b"WARC/1.1\r\n", "urn:c": b"", "urn:d": b"\xff\r\n\r\n"}
    records = [record("warcinfo", "info", b"format: WARC File Format 1.0\r\n")] + [record("response", n[4:], body) for n, body in bodies.items()]
    os.makedirs(f"{tmp_dir}/archives")
    for name in ("one", "two"):
        with open(f"{tmp_dir}/archives/{name}.warc" + ".gz" * packed, "wb") as file:
            file.write(b"".join(gzip.compress(r) if packed else r for r in records))
    read = warc.read_archive(spark, f"{tmp_dir}/archives").collect()
    assert sorted((r["record_id"], bytes(r["payload"])) for r in read) == sorted([*bodies.items()] * 2)
    with open(f"{tmp_dir}/short.warc", "wb") as file:
        file.write(records[1] + records[2][:-40])
    with pytest.raises(Exception, match="record cut short"):
        warc.read_archive(spark, f"{tmp_dir}/short.warc").collect()


def test_chats(spark):
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, None, None, "")],
                                     "conv_id long, turn long, role string, text string")
    calls = [(1, 1, "c", "b", "find", '{"n": 2, "q": "é"}'), (1, 1, "b", "a", "find", '{"q": 1, "z": true}'),
             (1, 1, "a", "gone", "find", "[1]"), (1, 1, "a", "gone", "find", "[1]"), (1, 2, "x", "y", "none", "{}"),
             (1, 2, "y", "x", "find", '{"q": "v"}'), (2, 5, "a", None, "find", "not json"), (2, 5, None, None, None, None)]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, uses_call string, tool string, arguments string")
    results = spark.createDataFrame([(1, "a", "r"), (1, "a", "s"), (1, "b", None), (1, "c", "t"), (1, "x", ""), (1, "y", ""), (3, "o", "?")],
                                    "conv_id long, call_id string, content string")
    parameters = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "number", False), ("find", "q", "string", True)],
                                       "tool string, parameter string, type string, required boolean")
    rows = tool_calls.format_chats(messages, calls, results, parameters).collect()
    problems = {(r["conv_id"], r["call_id"]): r["problems"] for r in rows if r["kind"] == "call"}
    assert problems == {
        (1, "a"): ["arguments are not an object"], (1, "b"): ["q is not string", "unexpected z"], (1, "c"): [],
        (1, "x"): ["unknown tool", "circular"], (1, "y"): ["circular"], (2, "a"): ["arguments are not an object", "no result"]}
    told = sorted((r for r in rows if r["conv_id"] == 1 and r["turn"] == 1), key=lambda r: r["step"])
    assert [(r["kind"], r["call_id"]) for r in told] == [
        ("message", None), ("call", "a"), ("result", "a"), ("call", "b"), ("result", "b"), ("call", "c"), ("result", "c")]
    lines = {(r["kind"], r["conv_id"], r["call_id"]): r["line"] for r in rows}
    assert lines["call", 1, "c"] == '{"arguments":{"n":2,"q":"é"},"id":"c","name":"find","role":"assistant","type":"tool_call"}'
    assert json.loads(lines["call", 2, "a"])["arguments"] == "not json"
    assert json.loads(lines["result", 1, "a"]) == {"content": "r", "role": "tool", "tool_call_id": "a"}
    assert [r["conv_id"] for r in rows if r["kind"] == "orphan"] == [3]
    assert len([r for r in rows if r["kind"] == "message"]) == 3


def test_long_chains_of_calls(spark):
    calls = spark.range(100).selectExpr("1L conv_id", "id turn", "cast(id as string) call_id", "cast(id - 1 as string) uses_call")
    order = {r["call_id"]: (r["depth"], r["ready_turn"]) for r in tool_calls.call_order(calls).collect()}
    assert order == {str(n): (n, n) for n in range(100)}


def test_calls_with_shared_or_missing_identifiers_stay(spark):
    # Chat turns made up for the test.
    calls = [(1, 1, "c", None, "f", "{}"), (1, 3, "c", "c", "f", "{}"), (1, 5, "c", "c", "g", "{}"), (1, 5, None, "c", "f", "{}")]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, uses_call string, tool string, arguments string")
    results = spark.createDataFrame([(1, "c", "z", 1), (1, "c", "y", 3), (1, "c", "x", 5), (1, None, "w", 5)],
                                    "conv_id long, call_id string, content string, turn long")
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    parameters = spark.createDataFrame([("f", "q", "string", False), ("g", "q", "string", False)],
                                       "tool string, parameter string, type string, required boolean")
    rows = tool_calls.format_chats(messages, calls, results, parameters).collect()
    told = sorted((r["turn"], r["step"], r["call_id"], r["problems"]) for r in rows if r["kind"] == "call")
    shared = ["shared identifier"]
    assert told == [(1, 1, "c", shared), (3, 3, "c", shared), (5, 5, "c", shared), (5, 7, None, ["no result", "no identifier"])]
    assert sorted((r["turn"], json.loads(r["line"])["content"]) for r in rows if r["kind"] == "result") == [(1, "z"), (3, "y"), (5, "x")]
    assert [(r["problems"], json.loads(r["line"])["content"]) for r in rows if r["kind"] == "orphan"] == [(["no identifier"], "w")]
