"""Named collections; all documents are made up for the tests."""

import json

from pyspark.sql import functions as F

from forkrank.plans import collections as jobs
from forkrank.sources.collections import load_collection, read_collection, rows_as_json, write_json_lines

GOOD = ['{"business_id":"a","name":"Caf\\u00e9 \\"X\\""}', ' {"business_id":\n "a"} ', '{"business_id":7}', "{}", "{}"]
BAD = ["", '{"business_id":"a"', '{"a":1} {"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},{}', "[1]", '"text"', "null", None]


def lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "doc string")


def held(collection):
    return sorted(r[0] for r in collection.select(F.to_json("doc")).collect())


def test_loads_add_and_reject(spark, scratch_dir):
    root = f"{scratch_dir}/business"
    assert read_collection(spark, root).count() == 0
    first = load_collection(spark, write_json_lines(lines(spark, GOOD + BAD), f"{scratch_dir}/export"), root)
    expected = sorted(json.dumps(json.loads(t), separators=(",", ":"), ensure_ascii=False) for t in GOOD)
    assert held(read_collection(spark, root)) == expected
    assert sorted(r.rejected for r in first.where("doc is null").collect()) == sorted(t or "" for t in BAD)
    load_collection(spark, write_json_lines(lines(spark, ['{"later":1}']), f"{scratch_dir}/export"), root)
    assert held(read_collection(spark, root)) == sorted([*expected, '{"later":1}'])
    assert first.count() == len(GOOD + BAD)


def test_rows_come_back_unchanged(spark, scratch_dir):
    rows = spark.createDataFrame([("Tab\t\"q\" \\ é\r\nline  ", 1), (None, 2), ("", 2), ("", 2)], "text string, n int")
    load_collection(spark, write_json_lines(rows_as_json(rows), f"{scratch_dir}/e"), f"{scratch_dir}/c")
    back = read_collection(spark, f"{scratch_dir}/c").select(F.expr("variant_get(doc, '$.text', 'string')"), F.expr("variant_get(doc, '$.n', 'int')"))
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, map(tuple, rows.collect())))


def test_report_counts_one_load(spark, data_dir):
    for _ in range(2):
        report = {r.collection: r for r in jobs.load_json_collections(spark, f"{data_dir}/odd").collect()}
        for name, table in {"business": "business_docs", "review": "reviews", "tip": "tips"}.items():
            rows = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
            assert report[name].documents == rows.count() == report[name].loaded + report[name].rejected
            if name != "business":
                assert report[name].rejected == 0
                assert report[name].businesses == rows.select("business_id").where("business_id is not null").distinct().count()
