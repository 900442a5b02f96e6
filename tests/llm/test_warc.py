"""The page archive: exact round trips and its choice of responses."""

import base64
import hashlib
import random

from cartlens.llm import warc
from cartlens.runtime import fresh_dir


def archived(spark, pages):
    path = fresh_dir(spark, "warc-test")
    warc.write_warc(warc.page_records(pages), path)
    return warc.read_warc(spark, path)


def test_payloads_survive_blank_lines_and_record_markers(spark):
    rng = random.Random(6)
    # Made-up payloads of everything that could confuse a reader of WARC files.
    parts = ["\r", "\n", "\r\n", "\r\n\r\n", "a", "é", "WARC/1.1\r\n", "Content-Length: 3\r\n\r\n"]
    rows = [(k, "http://x/\r\n b", "".join(rng.choices(parts, k=rng.randrange(8)))) for k in range(500)]
    rows += [(500, None, None), (501, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    restored = warc.restore_records(archived(spark, pages)).collect()
    found = {r["header"].split("<urn:page:")[1].split(">")[0]: bytes(r["payload"]) for r in restored}
    assert found == {str(k): (html or "").encode() for k, _, html in rows}
    for row in restored:
        digest = base64.b32encode(hashlib.sha1(bytes(row["payload"])).digest()).decode()
        assert f"WARC-Payload-Digest: sha1:{digest}\r\n" in row["header"]


def test_equal_payloads_are_stored_once(spark):
    rows = [(3, "a", "same"), (1, "b", "same"), (2, "c", "same"), (4, "d", ""), (5, "e", None), (6, "f", "own")]
    archive = archived(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    stored = sorted(bytes(r["payload"]) for r in archive if r["payload"] is not None)
    assert stored == [b"", b"own", b"same"]
    revisits = [r["header"] for r in archive if r["payload"] is None]
    assert len(revisits) == 3 and sum("WARC-Refers-To: <urn:page:1>" in h for h in revisits) == 2


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.restore_records(archived(spark, pages)).count() == 0
