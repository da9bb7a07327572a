"""Web archives written and read back, on made-up captures."""

from __future__ import annotations

import gzip
import hashlib
import os

from studyscope.llm import warc

SCHEMA = "capture_id long, url string, date string, payload string, request string, metadata string, original string"


def test_captures_survive_the_round_trip(spark, scratch):
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/" * 3
    long = "<p>é</p>" * 20_000
    payloads = {1: None, 2: "", 3: "short", 4: "short", 5: long, 6: long, 7: long, 8: tricky, 9: "\r\n\r\n", 10: "y" * 1000, 11: "y" * 1000,
                12: "z" * 999, 13: "z" * 999}
    rows = [(i, None if i == 3 else f"http://a.test/{i} \r\nX: 1", "2024-01-01T00:00:00Z", p, "GET /\r\n\r\n", f"n: {i}", "o") for i, p in payloads.items()]
    folder = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    found = {r.record_id: r for r in warc.assemble(warc.read_archives(spark, folder)).collect()}
    assert len(found) == len(payloads)
    originals = {5: 7, 6: 7, 10: 11}
    for i, payload in payloads.items():
        r, data = found[f"<urn:response:{i}>"], (payload or "").encode()
        assert (r.response.payload_bytes, r.response.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert r.response.record_type == ("revisit" if i in originals else "response")
        assert r.response.refers_to == (f"<urn:response:{originals[i]}>" if i in originals else None)
        assert bytes(r.response.payload) == (b"" if i in originals else data)
        assert [bytes(m.payload).decode() for m in r.metadata] == [f"n: {i}"]
        assert len(r.requests) == 1
        assert not r.response.truncated


def test_foreign_archives_with_chained_and_missing_records(spark, scratch):
    def record(kind, identity, extra, block, length=None):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{identity}>\r\n{extra}Content-Length: {length or len(block)}\r\n\r\n"
        return gzip.compress(f"{head}{block}\r\n\r\n".encode())

    os.makedirs(f"{scratch}/foreign")
    with open(f"{scratch}/foreign/a.warc.gz", "wb") as out:
        out.write(record("warcinfo", "i", "", "software: x"))
        out.write(record("request", "q", "WARC-Concurrent-To: <r>\r\n", "GET /"))
        out.write(record("metadata", "m", "WARC-Concurrent-To: <q>\r\n", "k: v"))
        out.write(record("metadata", "lost", "WARC-Concurrent-To: <nowhere>\r\n", "k: v"))
        out.write(record("revisit", "v", "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n", ""))
        out.write(record("response", "r", "", "cut off", length=5000))
    captures = {r.record_id: r for r in warc.assemble(warc.read_archives(spark, f"{scratch}/foreign")).collect()}
    assert captures.keys() == {"<r>", "<v>"}
    assert len(captures["<r>"].requests) == len(captures["<r>"].metadata) == 1
    assert captures["<r>"].response.truncated
    assert captures["<v>"].response.payload_digest == "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    assert captures["<v>"].requests == []


def test_no_record_is_lost_where_payloads_end_with_line_breaks(spark, scratch):
    captures = spark.range(60_000).selectExpr(
        "id AS capture_id", "concat('http://a.test/WARC/', id) AS url", "'2024-01-01T00:00:00Z' AS date",
        "concat(repeat('x', cast(id % 90 AS int)), repeat('\\r\\n', cast(id % 4 AS int))) AS payload",
        "'GET /\\r\\n\\r\\n' AS request", "concat('n: ', id, '\\r\\n') AS metadata", "'' AS original")
    warc.write_archives(captures.coalesce(2), f"{scratch}/many")
    found = warc.read_archives(spark, f"{scratch}/many").groupBy("record_type", "truncated").count().collect()
    assert sorted(map(tuple, found)) == [(kind, False, 60_000) for kind in ("metadata", "request", "response")]


def test_a_record_that_is_cut_off_ends_where_the_next_begins(spark, scratch):
    def record(identity, block, length=None, header_end="\r\n\r\n"):
        return f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{identity}>\r\nContent-Length: {length or len(block)}{header_end}{block}"

    os.makedirs(f"{scratch}/broken")
    whole = [record("a", "one") + "\r\n\r\n", record("b", "two, cut off", 300), record("c", "three") + "\r\n\r\n",
             record("d", "", 4, ""), record("e", "five") + "\r\n\r\n", record("f", "six", 10**6)]
    for name in ("a", "b"):
        with gzip.open(f"{scratch}/broken/{name}.warc.gz", "wb") as out:
            out.write("".join(whole).encode())
    spark.conf.set("spark.sql.files.openCostInBytes", "1")  # one task reads both files
    found = sorted((r.record_id, bytes(r.payload).decode(), r.truncated) for r in warc.read_archives(spark, f"{scratch}/broken").collect())
    spark.conf.unset("spark.sql.files.openCostInBytes")
    one = [("<a>", "one", False), ("<b>", "two, cut off", True), ("<c>", "three", False), ("<d>", "", True), ("<e>", "five", False), ("<f>", "six", True)]
    assert found == sorted(one * 2)


def test_records_are_joined_whichever_names_the_other(spark):
    links = [
        ("response", "r1", ["q1"]), ("request", "q1", []), ("metadata", "m1", ["r1"]),
        ("response", "r2", ["q2", "m2"]), ("request", "q2", None), ("metadata", "m2", []),
        ("revisit", "r3", []), ("request", "q3", ["r3"]), ("metadata", "a3", ["q3"]), ("metadata", "b3", ["a3"]), ("metadata", "c3", []),
        ("resource", "s3", ["c3", "b3"]), ("metadata", "lost", ["nowhere"]), ("response", "r4", []),
    ]
    records = spark.createDataFrame(links, "record_type string, record_id string, concurrent_to array<string>")
    found = {r.record_id: [sorted(x.record_id for x in part) for part in (r.requests, r.metadata)] for r in warc.assemble(records).collect()}
    assert found == {"r1": [["q1"], ["m1"]], "r2": [["q2"], ["m2"]], "r3": [["q3"], ["a3", "b3", "c3"]], "r4": [[], []]}


def test_no_captures(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert warc.assemble(warc.read_archives(spark, f"{scratch}/none")).count() == 0
