"""Delivered-line conversion and typing, catalogue upserts, review merges and stored tables."""

from __future__ import annotations

import datetime
import json

import pytest

from revkit.operators import merge as M
from revkit.plans import etl, inputs, lines
from revkit.plans import sql as oracle_sql
from revkit.sources import lines as L
from revkit.sources.tables import read_stored
from tests.oracle import assert_same

# Made-up delivered lines covering each accepted and rejected form.
SAMPLE_LINES = [
    ('{"asin": "B0AAAAAAAA", "overall": 5.0, "verified": true}', {"asin": "B0AAAAAAAA", "overall": 5.0, "verified": True}),
    ("{'asin': 'B0AAAAAAAB', 'overall': nan, 'verified': True, 'vote': None}",
     {"asin": "B0AAAAAAAB", "overall": None, "verified": True, "vote": None}),
    ('  {"Summary": "A", "summary": "b", "x": NaN}  ', {"Summary": "A", "summary": "b", "x": None}),
    ("{'title': 'Café \"quoted\"', 'ok': False, 'n': null}", {"title": 'Café "quoted"', "ok": False, "n": None}),
    ('{"asin": "B0AAAAAAAC", "overall": 4.0', None),
    ("", None),
    ("   ", None),
    ("null", None),
    ('[{"asin": "B0AAAAAAAD"}]', None),
    ("<html><body>502 Bad Gateway</body></html>", None),
    ("{'a': __import__('os')}", None),
    ('{"a": ' + "[" * 100_000, None),
    ('{"a": ' + "[" * 100_000 + "]" * 100_000 + "}", None),
]


@pytest.mark.parametrize("line,expected", SAMPLE_LINES)
def test_to_strict_json(line, expected):
    record, reason = L.to_strict_json(line)
    if expected is None:
        assert record is None and reason
    else:
        assert reason is None
        assert json.loads(record) == expected
        assert list(json.loads(record)) == list(expected)


def test_classified_lines(spark):
    """Strict objects keep their text; what follows an object, or breaks the line, is not ignored."""
    more = [('{"a": 1} {"b": 2}', None), ('{"a": 1}, {"b": 2}', None), ('{"a": 1}x', None), ('{"a": 1, "a": 2}', {"a": 2}),
            ('{"a":\n1}', {"a": 1}), (None, None)]
    sample = SAMPLE_LINES + more
    df = spark.createDataFrame([(i, "reviews_x", None, line) for i, (line, _) in enumerate(sample)],
                               "line_id bigint, source_file string, arrived_at timestamp, line string")
    for r in L.classify_lines(df).collect():
        expected = sample[r["line_id"]][1]
        assert (r["record"] is None) == (expected is None) == (r["reason"] is not None)
        assert expected is None or (json.loads(r["record"]) == expected and "\n" not in r["record"])


def test_lines_are_parsed_in_python_once(spark, sf001):
    plan = lines.parse_review_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_catalogue_text_of_another_type_is_null(spark):
    df = spark.createDataFrame([(1, '{"asin": "B0X", "title": 12, "price": 9.5, "brand": true}')], "line_id bigint, record string")
    row = L.parse_catalogue(df).first()
    assert (row["asin"], row["title"], row["price"], row["brand"]) == ("B0X", None, None, None)


def test_typed_review_fields(spark):
    # made-up records with drifting types
    recs = [
        (1, '{"reviewerID": "A1", "asin": "B0X", "overall": "5.0", "unixReviewTime": "1388534400", "vote": 12, "verified": true}'),
        (2, '{"reviewerID": "A2", "asin": 7, "overall": true, "unixReviewTime": 1388534400, "summary": {"x": 1}}'),
        (3, '{"reviewerid": "A3", "overall": null, "unixReviewTime": 1.5}'),
    ]
    df = spark.createDataFrame([(i, datetime.datetime(2020, 1, 1), r) for i, r in recs],
                               "line_id bigint, arrived_at timestamp, record string")
    got = {r["line_id"]: r for r in L.parse_reviews(df).collect()}
    assert (got[1]["overall"], got[1]["unixReviewTime"], got[1]["vote"], got[1]["verified"]) == (5.0, 1388534400, "12", True)
    assert (got[2]["asin"], got[2]["overall"], got[2]["summary"]) == ("7", None, None)
    assert (got[3]["reviewerID"], got[3]["overall"], got[3]["unixReviewTime"]) == (None, None, None)


def test_rank_string_or_array(spark):
    df = spark.createDataFrame([(1, '{"rank": ["1 in A", "2 in B"]}'), (2, '{"rank": "3 in C"}'), (3, '{"rank": 4}')],
                               "line_id bigint, record string")
    got = {r["line_id"]: r["rank"] for r in L.parse_catalogue(df).collect()}
    assert got == {1: "1 in A, 2 in B", 2: "3 in C", 3: None}


def test_conversion_keeps_every_record_line(spark, sf001):
    classified = lines.classified_lines(spark, sf001).collect()
    assert len(classified) == spark.read.parquet(f"{sf001}/review_lines.parquet").count()
    for r in classified:
        if r["record"] is not None:
            assert isinstance(json.loads(r["record"]), dict)
            strict = r["line"].strip()
            try:
                assert json.loads(r["record"]) == json.loads(strict, parse_constant=lambda _: None)
            except ValueError:
                pass


@pytest.mark.parametrize("name", ["upsert_catalog_updates", "write_reviews_by_month", "run_etl"])
def test_matches_sql(spark, sf001, odd_dir, name):
    fn = getattr(etl, name)
    assert_same(fn(spark, sf001), oracle_sql.load(name), sf001)
    assert_same(fn(spark, odd_dir), oracle_sql.load(name), odd_dir)


def test_upsert_is_idempotent(spark, sf001):
    from revkit.plans import inputs
    from revkit.sources.tables import read_table
    products = inputs.raw_products(spark, sf001, ["asin", "title", "brand", "main_cat", "price", "also_buy"])
    updates = read_table(spark, sf001, "catalog_updates")
    once = M.upsert_catalogue(products, updates)
    twice = M.upsert_catalogue(once.drop("updated_at"), updates)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_merge_reviews_rules(spark):
    # made-up stored reviews and delivered lines: a repeated identity, an untouched one,
    # one without a time, and a new identity
    target = spark.createDataFrame(
        [("U1", "P1", 10, 4.0, "old", 0), ("U1", "P1", 10, 4.0, "old", 0), ("U2", "P2", 20, 3.0, "keep", 1),
         ("U3", "P3", None, 2.0, "no time", 0)],
        "user_id string, product_id string, review_epoch bigint, rating double, review_text string, helpful_votes int")
    t0 = datetime.datetime(2020, 1, 1)
    new = spark.createDataFrame(
        [(1, t0, "U1", "P1", 10, 5.0, "first", "2"),
         (2, t0 + datetime.timedelta(days=1), "U1", "P1", 10, 1.0, "<b>latest</b>", "1,234"),
         (3, t0, "U9", "P9", 30, 3.0, "new one", None),
         (4, t0, None, "P1", 10, 1.0, "no user", None)],
        "line_id bigint, arrived_at timestamp, reviewerID string, asin string, unixReviewTime bigint, "
        "overall double, reviewText string, vote string")
    merged = M.merge_reviews(target, new)
    rows = sorted((r["user_id"], r["product_id"], r["review_epoch"] or -1, r["review_text"], r["helpful_votes"], r["source"])
                  for r in merged.collect())
    assert rows == [("U1", "P1", 10, "latest", 1234, "lines"), ("U2", "P2", 20, "keep", 1, "records"),
                    ("U3", "P3", -1, "no time", 0, "records"), ("U9", "P9", 30, "new one", 0, "lines")]
    again = M.merge_reviews(merged.drop("source"), new)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_run_etl_twice_same_tables(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(etl.run_etl(spark, sf001, store).collect())
    second = sorted(etl.run_etl(spark, sf001, store).collect())
    assert first == second
    assert read_stored(spark, store, "reviews").count() == dict(first)["reviews"]


def test_convert_gzip_files(spark, tmp_path):
    import gzip
    src = tmp_path / "raw"
    src.mkdir()
    # made-up raw delivery files: two review lines (one Python-literal), a truncated line,
    # a blank line and one catalogue line
    with gzip.open(src / "reviews_2014_01.json.gz", "wt", encoding="utf-8") as f:
        f.write('{"asin": "B0AAAAAAAA", "overall": 5.0}\n')
        f.write("{'asin': 'B0AAAAAAAB', 'overall': nan, 'verified': True}\n")
        f.write('{"asin": "B0AAAAAAAC", "over\n')
        f.write("\n")
    with gzip.open(src / "meta_2014_01.json.gz", "wt", encoding="utf-8") as f:
        f.write('{"asin": "B0AAAAAAAA", "title": "Caf\\u00e9 cable"}\n')
    out = str(tmp_path / "out")
    counts = {r["output"]: r["n_rows"] for r in lines.convert_text_files(spark, str(src), out).collect()}
    assert counts == {"records/review": 2, "records/catalogue": 1, "quarantine": 2}
    recs = [json.loads(r["record"]) for r in lines.written_records(spark, out, "review").collect()]
    assert sorted(r["asin"] for r in recs) == ["B0AAAAAAAA", "B0AAAAAAAB"]
    assert [r for r in recs if r["asin"] == "B0AAAAAAAB"][0] == {"asin": "B0AAAAAAAB", "overall": None, "verified": True}


def test_etl_from_json_files_equals_etl_from_tables(spark, sf0001, tmp_path):
    files, stores = str(tmp_path / "files"), [str(tmp_path / "a"), str(tmp_path / "b")]
    inputs.raw_reviews(spark, sf0001).write.option("compression", "gzip").json(f"{files}/reviews")
    inputs.raw_products(spark, sf0001).write.json(f"{files}/products")
    # Made up: lines that hold no record.
    spark.createDataFrame([("<html>error</html>",), ('{"asin": "B0',), ("",)], "value string").write.mode("append").text(f"{files}/reviews")
    want = etl.run_etl(spark, sf0001, stores[0]).collect()
    assert etl.etl_from_json_files(spark, f"{files}/reviews", f"{files}/products", stores[1]).collect() == want
    for table in ["reviews", "products", "users"]:
        a, b = (read_stored(spark, store, table) for store in stores)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table


def test_etl_from_delivered_lines(spark, tmp_path):
    # Made-up deliveries: an empty record, a redelivered line, a listing without reviews and a broken line.
    lines_in = [("reviews_1", '{"reviewerID": "U1", "asin": "B0A", "overall": "4", "style": {"color": "red"}}'), ("reviews_1", "{}"),
                ("reviews_2", '{"reviewerID": "U1", "asin": "B0A", "overall": "4", "style": {"color": "red"}}'),
                ("reviews_2", "{'reviewerID': 'U2', 'reviewerName': None, 'asin': 'B0B'}"), ("reviews_2", '{"asin": '),
                ("meta_1", '{"asin": "B0A", "title": "One &amp; two", "price": "$3.50", "rank": ["1", "2"]}'), ("meta_1", '{"asin": "B0C"}'), ("meta_1", "{}")]
    spark.createDataFrame([(i, f, datetime.datetime(2020, 1, 1), line) for i, (f, line) in enumerate(lines_in)],
                          "line_id bigint, source_file string, arrived_at timestamp, line string").write.parquet(str(tmp_path / "review_lines.parquet"))
    store = str(tmp_path / "store")
    for _ in range(2):
        counts = {r["table"]: r["n_rows"] for r in etl.run_etl_from_json(spark, str(tmp_path), store).collect()}
        assert counts == {"reviews": 4, "users": 3, "products": 1, "rejected": 1}
    listing = read_stored(spark, store, "products").first()
    assert (listing["product_id"], listing["title"], listing["price"], listing["rank"]) == ("B0A", "One & two", 3.5, "1, 2")
    reviews = read_stored(spark, store, "reviews").collect()
    assert sorted((r["user_id"] or "", r["rating"] or 0.0, r["style"] and r["style"]["color"]) for r in reviews)[-2:] == [("U1", 4.0, "red"), ("U2", 0.0, None)]
