"""Catalog feed parsing, merge, history and as-of lookups against plain-Python versions."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from cartlens.plans import catalog as ca
from cartlens.sources.catalog_feed import catalog_feed_rejects, catalog_feed_rows
from cartlens.sources.tables import read_table
from tests.oracle import norm, spark_rows


class Unclosed(Exception):
    pass


def _split(text):
    """Character-by-character CSV split: a field starting with a quote runs to
    the next undoubled quote, which a comma or the end must follow."""
    fields, i, n = [], 0, len(text)
    while True:
        value = []
        if i < n and text[i] == '"':
            i += 1
            while True:
                if i >= n:
                    raise Unclosed()
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    i += 1
                    if i < n and text[i] != ",":
                        raise Unclosed()
                    break
                value.append(text[i])
                i += 1
        while i < n and text[i] != ",":
            value.append(text[i])
            i += 1
        fields.append("".join(value))
        if i >= n:
            return fields
        i += 1


def _python_parse(root):
    rows = pq.read_table(f"{root}/catalog_feed_lines.parquet").to_pylist()
    lines = sorted({(r["feed_file"], r["line_no"], r["line"]) for r in rows})
    headers = {}
    for f, n, text in lines:
        if n == 1:
            headers[f] = [h.strip() for h in _split(text[:-1] if text.endswith("\r") else text)]
    valid, rejects = {}, {}
    for f, n, text in lines:
        if n == 1:
            continue
        body = text[:-1] if text.endswith("\r") else text
        try:
            fields = _split(body)
        except Unclosed:
            rejects[(f, n)] = (text, "unclosed_quote")
            continue
        header = headers[f]
        if len(fields) != len(header):
            rejects[(f, n)] = (text, "field_count")
            continue
        rec = dict(zip(header, fields))
        if not re.fullmatch(r"[0-9]+", rec["product_id"].strip()) or int(rec["product_id"]) >= 2**63:
            rejects[(f, n)] = (text, "bad_id")
            continue
        if not all(re.fullmatch(r"[0-9]*", v) and int(v or 0) < 2**31 for v in (rec[c].strip() for c in ("aisle_id", "department_id"))):
            rejects[(f, n)] = (text, "bad_number")
            continue
        num = lambda s: int(s.strip()) if s.strip() else None
        valid[(f, n)] = (num(rec["product_id"]), rec["product_name"] or None, num(rec["aisle_id"]), num(rec["department_id"]))
    return valid, rejects


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_parse_matches_python_csv(spark, request, folder):
    root = request.getfixturevalue(folder)
    valid, rejects = _python_parse(root)
    feed = read_table(spark, root, "catalog_feed_lines")
    got_valid = {(r[0], r[1]): tuple(r[2:]) for r in spark_rows(catalog_feed_rows(feed))}
    got_rejects = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(catalog_feed_rejects(feed))}
    assert got_valid == valid
    assert got_rejects == rejects
    assert rejects, "the sample carries broken lines"


def _feed_date(f):
    return dt.date.fromisoformat(re.search(r"(\d{4}-\d{2}-\d{2})", f).group(1))


def _python_upsert(root):
    valid, _ = _python_parse(root)
    state = {
        r["product_id"]: (r["product_name"], r["aisle_id"], r["department_id"], None)
        for r in pq.read_table(f"{root}/products.parquet").to_pylist()
    }
    for (f, n), (pid, name, aisle, dept) in sorted(valid.items(), key=lambda kv: (_feed_date(kv[0][0]), kv[0][1])):
        state[pid] = (name, aisle, dept, f)
    return state


def _python_history(root):
    valid, _ = _python_parse(root)
    seq = {}
    for r in pq.read_table(f"{root}/products.parquet").to_pylist():
        seq.setdefault(r["product_id"], []).append((None, (r["product_name"], r["aisle_id"], r["department_id"])))
    per_day = {}
    for (f, n), (pid, name, aisle, dept) in valid.items():
        key = (pid, _feed_date(f))
        if key not in per_day or per_day[key][0] < n:
            per_day[key] = (n, (name, aisle, dept))
    for (pid, day), (_, attrs) in sorted(per_day.items(), key=lambda kv: kv[0][1]):
        seq.setdefault(pid, []).append((day, attrs))
    out = {}
    for pid, items in seq.items():
        versions = []
        for day, attrs in items:
            if not versions or versions[-1][1] != attrs:
                versions.append((day, attrs))
        for i, (day, attrs) in enumerate(versions):
            to = versions[i + 1][0] if i + 1 < len(versions) else None
            out[(pid, day)] = (*attrs, to, to is None)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upsert_matches_sequential_apply(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r[0]: tuple(r[1:]) for r in spark_rows(ca.product_catalog_upsert_job(spark, root))}
    assert got == _python_upsert(root)


def test_stored_catalog_takes_updates_one_by_one(spark, odd, tmp_path):
    path, feed = str(tmp_path / "products"), read_table(spark, odd, "catalog_feed_lines")
    ca.create_catalog(read_table(spark, odd, "products"), path)
    files = sorted(r[0] for r in feed.select("feed_file").distinct().collect())
    # The first file comes once more at the end.
    for some in (files[:1], files[1:], files[:1]):
        ca.update_catalog(feed.where(feed.feed_file.isin(some)), path)
    stored, version = ca.stored_catalog(spark, path)
    got = {r[0]: tuple(r[1:]) for r in spark_rows(stored.select(*ca.CATALOG_COLUMNS))}
    assert version == 3 and got == _python_upsert(odd)


def test_reapplying_a_file_changes_nothing(spark, odd):
    products = read_table(spark, odd, "products")
    feed = read_table(spark, odd, "catalog_feed_lines")
    rows = catalog_feed_rows(feed)
    once = ca.merge_catalog_updates(ca.catalog_state(products), rows)
    again = ca.merge_catalog_updates(once, rows.where(rows.feed_file == rows.agg({"feed_file": "min"}).first()[0]))
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(again), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_python_versions(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r[0], r[4]): (r[1], r[2], r[3], r[5], r[6]) for r in spark_rows(ca.product_catalog_history_job(spark, root))}
    assert got == _python_history(root)
    upsert = _python_upsert(root)
    current = {k[0]: v[:3] for k, v in got.items() if v[4]}
    assert current == {pid: v[:3] for pid, v in upsert.items()}


def test_as_of_lookup_matches_python(spark, odd):
    history = _python_history(odd)
    by_product = {}
    for (pid, start), (name, aisle, dept, end, _) in history.items():
        by_product.setdefault(pid, []).append((start, end, (name, aisle, dept, start)))
    orders = {}
    for r in pq.read_table(f"{odd}/grocery_orders.parquet").to_pylist():
        orders[r["order_id"]] = r["placed_at"]
    want = []
    for r in pq.read_table(f"{odd}/order_lines_prior.parquet").to_pylist():
        if r["order_id"] not in orders:
            continue
        placed = orders[r["order_id"]]
        day = placed.astimezone(dt.timezone.utc).date()
        match = (None, None, None, None)
        for start, end, attrs in by_product.get(r["product_id"], []):
            if (start is None or start <= day) and (end is None or day < end):
                match = attrs
        want.append(tuple(norm(x) for x in (r["order_id"], r["product_id"], r["add_to_cart_order"], placed, *match)))
    got = spark_rows(ca.lines_with_catalog_as_of_job(spark, odd))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_short_and_long_lines_are_field_count_rejects(spark):
    from cartlens.sources.catalog_feed import parse_catalog_feed

    # Made-up update file with a line missing fields and a line with extra fields.
    feed = spark.createDataFrame(
        [
            ("catalog_update_2025-01-02.csv", 1, "product_id,aisle_id,department_id,product_name\r"),
            ("catalog_update_2025-01-02.csv", 2, "5,1,2"),
            ("catalog_update_2025-01-02.csv", 3, "5,1,2,abc,extra"),
            ("catalog_update_2025-01-02.csv", 4, '007 ,, 3 ,"a ""b"", c"\r'),
            ("catalog_update_2025-01-02.csv", 5, "N/A,1,2,x"),
            ("catalog_update_2025-01-02.csv", 6, "8,x1,2,y"),
            ("catalog_update_2025-01-02.csv", 7, '9,1,2,"open'),
            ("catalog_update_2025-01-02.csv", 8, '9,2,3,"9" Round'),
            ("catalog_update_2025-01-02.csv", 9, "99999999999999999999,1,2,x"),
            ("catalog_update_2025-01-02.csv", 10, "9,1,2147483648,x"),
            ("catalog_update_2025-01-02.csv", 11, " 9223372036854775807,2147483647,,x"),
        ],
        "feed_file string, line_no int, line string",
    )
    got = {r["line_no"]: (r["reason"], r["product_id"], r["product_name"], r["aisle_id"], r["department_id"])
           for r in parse_catalog_feed(feed).collect()}
    assert got[2][0] == "field_count" and got[3][0] == "field_count"
    assert got[4] == (None, 7, 'a "b", c', None, 3)
    assert got[5][0] == "bad_id" and got[6][0] == "bad_number" and got[7][0] == "unclosed_quote"
    assert got[8][0] == "unclosed_quote" and got[9][0] == "bad_id" and got[10][0] == "bad_number"
    assert got[11] == (None, 2**63 - 1, "x", 2**31 - 1, None)


def test_splitter_matches_character_scan_on_random_lines(spark):
    import random

    from cartlens.functions.csvtext import quotes_close, split_fields

    rng = random.Random(11)
    alphabet = ['"', '"', ",", ",", "a", "b", " ", "\\\\", "é"]
    # Made-up lines mixing quotes, commas, blanks and backslashes.
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select("line", quotes_close(df.line).alias("ok"), split_fields(df.line).alias("f")).collect()
    for row in got:
        try:
            want = _split(row["line"])
        except Unclosed:
            want = None
        assert row["ok"] == (want is not None), row["line"]
        if want is not None:
            assert list(row["f"]) == want, row["line"]
