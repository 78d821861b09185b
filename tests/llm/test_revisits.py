"""Revisits against looking through all captures; the addresses and tags are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marketlens.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>"
START = datetime(2031, 1, 1)


def test_addresses_that_mean_the_same(spark):
    same = ["http://a.example/x/", "https://www.A.example:443/x?utm_source=f#top", "a.example/x?ref=1"]
    rows = spark.createDataFrame([(u,) for u in [*same, "a.example/x?b=2&a=1", None]], "url string")
    keys = [r[0] for r in rows.select(canonical_url(F.col("url"))).collect()]
    assert keys == ["a.example/x"] * 3 + ["a.example/x?a=1&b=2", None]


def test_latest_earlier_response_is_checked(spark):
    rng = random.Random(6)
    rows = []
    for k in range(600):
        url = rng.choice(["http://hot.example/p"] * 5 + [f"http://s{k % 9}.example/"])
        tag = rng.choice([None, '"a"', '"b"'])
        headers = {"Date": f"d{k}", "Content-Length": str(k)} | ({"ETag": tag} if tag else {})
        at = None if k % 97 == 0 else START + timedelta(hours=rng.randint(0, 400))
        rows.append((k, url, at, rng.choice([200, 304, 304]), headers))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    for k, url, at, status, headers in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[3] == 200 and r[1] == url and at and r[2] and r[2] < at]
        latest = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        tags = (headers.get("ETag"), latest[4].get("ETag")) if latest else ()
        outcome = "missing" if not latest else "unverified" if None in tags else "resolved" if tags[0] == tags[1] else "changed"
        assert got[k].outcome == outcome
        if outcome == "resolved":
            assert got[k].response_id == latest[0]
            assert got[k].headers == {"date": f"d{k}", "content-length": str(latest[0]), "etag": tags[0]}
        else:
            assert got[k].response_id is None


def test_captures_without_address_and_headers_in_two_spellings(spark):
    rows = [
        (1, None, START, 200, {"ETag": '"a"'}), (2, None, START + timedelta(1), 304, {"ETag": '"a"'}),
        (3, "a.example", START, 200, {"ETag": '"a"', "etag": '"b"', "Via": "x", "via": "y"}),
        (4, "a.example", START + timedelta(1), 304, {"etag": '"c"', "ETAG": '"a"'}),
    ]
    got = {r.record_id: (r.outcome, r.headers) for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: ("missing", None), 4: ("resolved", {"etag": '"a"', "via": "x"})}


def test_no_captures_and_no_headers(spark):
    rows = [(1, "a.example", START, 200, None), (2, "a.example", START + timedelta(1), 304, None), (3, None, START, 304, {})]
    got = {r.record_id: r.outcome for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: "unverified", 3: "missing"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
