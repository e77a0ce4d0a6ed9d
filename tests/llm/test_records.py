"""Vectors, addresses, chats and archives against brute force and round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm import archives, chat, nearest, url_filters


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in random.normal(0, 0.2, (300, 8))]
    vectors[7] = vectors[9] = vectors[11]
    rows = [(n, v) for n, v in enumerate(vectors)]
    unusable = [(900, None), (950, [None] * 8), (1000, [float("nan")] * 8), (1050, [float("inf")] * 8), (1100, [1.0])]
    table = spark.createDataFrame(rows + unusable, "id long, vector array<float>")
    points = nearest.quantized(table, dimensions=8)
    got = {tuple(r) for r in nearest.top_k(points, F.col("id") % 50 == 0, k=5, dimensions=8).collect()}
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    want = set()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = sorted((-scores[n], n) for n in range(300) if n != query)[:5]
        want |= {(query, rank + 1, n, int(-score)) for rank, (score, n) in enumerate(best)}
    assert got == want
    assert nearest.top_k(points.limit(0), F.col("id") % 50 == 0, k=5, dimensions=8).count() == 0


def test_urls_get_their_longest_rule(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/163#top": ("example.org", "/en/163", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.net/org/": ("x.net", "/org/", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash", "kept", "clash") for u in cases], "url string, host string, found string, rule string")
    judged = url_filters.judge_urls(pages, rules).collect()
    assert {r["url"]: tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in judged} == cases
    assert {r["found"] for r in judged} == {"kept"}
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 0")
    cascade = url_filters.Cascade.build(listed, universe)
    assert len(cascade.levels) > 1
    wrong = universe.where(cascade.holds(F.col("key")) != F.expr("key % 7 = 0"))
    assert wrong.count() == 0


def test_filters_of_a_short_list_stay_small_over_many_keys(spark):
    universe = spark.range(500_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filters.Cascade.build(universe.where("key % 100000 = 7"), universe)
    assert sum(len(level.words) for level in cascade.levels) < 50
    assert sorted(r["key"] for r in universe.where(cascade.holds(F.col("key"))).collect()) == ["100007", "200007", "300007", "400007", "7"]


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\n", "<\\/s> <\\\\/s>", "a\\"])
def test_escaped_text_has_no_control_strings(text):
    piece, start, end = chat.format_turn("user\n", text)
    assert not any(mark in piece[start:end] for mark in chat.CONTROL)
    assert chat.read_turn(piece) == ("user\n", text)


def test_events_fold_into_final_messages(spark):
    events = [  # a made-up log
        (1, 1, 0, "delta", "user", "helo"), (1, 1, 1, "edit", None, "hello"), (1, 2, 2, "delta", "assistant", "bad"),
        (1, 2, 3, "regenerate", None, None), (1, 2, 5, "delta", None, " there"), (1, 2, 4, "delta", None, "hi"),
        (None, 1, 0, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conversation long, message long, seq long, kind string, role string, text string")
    pieces = chat.format_conversations(log)
    turns = {(r["conversation"], r["message"]): chat.read_turn(r["piece"]) for r in pieces.collect()}
    assert turns == {(1, 1): ("user", "hello"), (1, 2): ("assistant", "hi there"), (None, 1): ("", "")}
    summary = {r["conversation"]: (r["n_turns"], r["loss_chars"]) for r in chat.summarize_formatted(pieces).collect()}
    assert summary == {1: (2, 8), None: (1, 0)}


def test_arc_versions_convert_to_warc(spark, work_dir):
    page = b"<p>" + b"x" * 2000

    def arc(version: int, names: bytes, more: bytes, bodies: list[bytes]) -> bytes:
        about = b"%d 0 example\n%s\n" % (version, names)
        out = b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain%s %d\n%s" % (more, len(about), about)
        for body in bodies:
            out += b"\nhttp://a.org/ 192.0.2.1 20200102030405 text/html%s %d\n%s" % (more, len(body), body)
        return out

    os.mkdir(os.path.join(work_dir, "arcs"))
    head = b"HTTP/1.1 200 OK\r\n\r\n"
    dns = b"dns:a.org 192.0.2.9 20200102 text/dns 8\na.org. A"
    for name, data in {
        "dns": b"filedesc://d.arc 0.0.0.0 20200101000000 text/plain 4\n1 0\n" + dns,
        "one": arc(1, b"URL IP-address Archive-date Content-type Archive-length", b"", [head + page, b"plain \xff\r\n\r\n"]),
        "two": arc(2, b"URL ... Archive-length", b" 200 - - 0 a.arc", [head + page, b"", b"http://b 1 2 3 4\n"]),
    }.items():
        with open(os.path.join(work_dir, "arcs", name), "wb") as file:
            file.write(data)
    records = archives.read_arcs(spark, os.path.join(work_dir, "arcs"))
    keyed = records.withColumn("key", F.when(F.col("archive").endswith("two"), 1000).when(F.col("archive").endswith("dns"), -1000).otherwise(0) + F.col("offset"))
    archives.write_warcs(keyed, os.path.join(work_dir, "warcs"))
    back = archives.read_warcs(spark, os.path.join(work_dir, "warcs")).collect()
    assert sorted((r["record_type"], int(r["payload_bytes"]), bytes(r["payload"])) for r in back) == [
        ("resource", 0, b""), ("resource", 8, b"a.org. A"), ("resource", 11, b"plain \xff\r\n\r\n"),
        ("resource", 17, b"http://b 1 2 3 4\n"), ("response", 2003, page), ("revisit", 2003, b""),
    ]
    ids = {r["record_id"]: r for r in back}
    revisit = next(r for r in back if r["record_type"] == "revisit")
    assert bytes(ids[revisit["refers_to"]]["payload"]) == page and revisit["date"] == "2020-01-02T03:04:05Z"
    assert revisit["profile"].endswith("/identical-payload-digest") and revisit["content_type"] == "application/http; msgtype=response"
    kept = next(r for r in back if r["url"] == "dns:a.org")
    assert (kept["ip"], kept["content_type"], kept["date"], kept["profile"]) == ("192.0.2.9", "text/dns", "2020-01-02T00:00:00Z", None)


def test_each_record_is_a_gzip_member_of_a_bounded_file(spark, work_dir):
    big = bytes(17 << 20)  # ends with a length byte that isn't zero
    rows = [(n, "http://a.org/", "192.0.2.1", "20200101000000", "text/plain", b"", b"%d" % n * 3000) for n in range(100)]
    rows.append((100, "http://a.org/", "-", "20200101000000", "text/plain", b"", big))
    records = spark.createDataFrame(rows, "key long, url string, ip string, date string, mime string, head binary, payload binary")
    folder = os.path.join(work_dir, "warcs")
    archives.write_warcs(records.coalesce(1), folder, file_bytes=50_000)
    sizes, members = [], 0
    for name in os.listdir(folder):
        if not name.startswith("part-"):
            continue
        with open(os.path.join(folder, name), "rb") as file:
            data = file.read()
        sizes.append(0)
        while data := data.lstrip(b"\0"):
            reader = zlib.decompressobj(wbits=31)
            record = reader.decompress(data)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and reader.eof
            data, members = reader.unused_data, members + 1
            sizes[-1] += len(record)
    assert members == 101 and len(sizes) > 5 and sorted(sizes)[-2] < 60_000
    back = {r["record_id"]: bytes(r["payload"]) for r in archives.read_warcs(spark, folder).collect()}
    assert back == {f"<urn:x-arc-record:{r[0]}>": r[-1] for r in rows}


def test_archives_with_a_malformed_version_line():
    # Made-up archive whose version block lacks its number.
    assert list(archives.parse_arc("a.arc", b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain 3\nx y\nno record\n")) == []
