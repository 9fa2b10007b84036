"""Jobs that write tables, run again, restarted or beside each other.  All rows are made up for the tests."""

import glob
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from forkrank.config import output_root
from forkrank.functions import text as X
from forkrank.operators.flatten import flatten_records
from forkrank.plans import ingest, ratings, text
from forkrank.sources import io
from forkrank.sources.tables import TIPS
from forkrank.sources.versions import current_version, new_version, write_version
from forkrank.streaming import jobs as streams


@pytest.fixture()
def split_source(spark, data_dir, scratch_dir):
    """A folder whose reviews and tips arrive in two parts; ``arrive()`` adds the second."""
    later = {}
    for name in ("business_docs", "reviews", "tips", "shell_lines", "lexicon", "stop_terms"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name in ("reviews", "tips"):
            second = F.crc32("user_id") % 3 == 0
            later[name] = rows.where(second).unionByName(rows.limit(20))
            rows = rows.where(~second)
        rows.coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")

    def arrive():
        for name, rows in later.items():
            rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")

    return scratch_dir, arrive


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_later_runs_leave_earlier_results_readable(spark, data_dir):
    first = ratings.build_user_index(spark, f"{data_dir}/sf0.001")
    before = rows_of(first)
    ratings.prepare_rating_triples(spark, f"{data_dir}/sf0.001")
    assert rows_of(first) == before


def test_only_published_versions_are_current(spark, scratch_dir):
    assert current_version(spark, scratch_dir + "/t") is None
    write_version(spark.range(3), scratch_dir + "/t")
    spark.range(5).write.parquet(new_version(scratch_dir + "/t"))  # stopped before it was published
    assert spark.read.parquet(current_version(spark, scratch_dir + "/t")).count() == 3


def test_batch_loads_without_success_markers(spark, split_source, scratch_dir):
    source, arrive = split_source
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        reviews, tips = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("reviews", "tips"))
        bad = reviews.limit(4).withColumn("stars", F.lit(9))
        load = lambda rows: ingest.merge_reviews(spark, rows, scratch_dir + "/out/r", scratch_dir + "/out/rq")
        once = rows_of(load(reviews.unionByName(bad.withColumn("review_id", F.concat(F.lit("x"), "review_id")))))
        assert rows_of(load(reviews)) == once
        assert spark.read.parquet(scratch_dir + "/out/rq").count() >= 4
        half = tips.where(F.crc32("text") % 2 == 0), tips.where(F.crc32("text") % 2 == 1)
        for part in half:
            merged = ingest.merge_tip_rows(spark, part, scratch_dir + "/out/t", scratch_dir + "/out/tq")
        assert rows_of(merged) == rows_of(ingest.merge_tip_rows(spark, tips, scratch_dir + "/all/t", scratch_dir + "/all/tq"))
        files = set(merged.inputFiles())
        assert set(ingest.merge_tip_rows(spark, tips, scratch_dir + "/out/t", scratch_dir + "/out/tq").inputFiles()) == files
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_a_tip_keeps_its_largest_compliment_count(spark, scratch_dir):
    results = []
    for day, text, compliments in [("2019-03-01", None, None), ("2019-03-01", None, 2), ("2019-03-01", None, 1), ("2020-01-05", "", 0)]:
        tip = spark.createDataFrame([("u", "b", day, text, compliments)], TIPS)
        results.append(ingest.merge_tip_rows(spark, tip, scratch_dir + "/t", scratch_dir + "/q"))
    counts = [sorted((str(r.day), r.compliment_count) for r in result.collect()) for result in results]
    assert counts == [[("2019-03-01", None)], [("2019-03-01", 2)], [("2019-03-01", 2)], [("2019-03-01", 2), ("2020-01-05", 0)]]
    assert len(results[-1].inputFiles()) == 3  # nothing was added for the smaller count


def test_the_default_warehouse_is_refused_on_a_cluster(spark, scratch_dir, monkeypatch):
    """Refused only when executors write to disks of their own; a shared one is used."""
    default = os.path.abspath("spark-warehouse")
    for master in ("local[4]", "local-cluster[3,4,10240]", "spark://host:7077"):
        session = SimpleNamespace(conf={"spark.sql.warehouse.dir": f"file:{default}"}, sparkContext=SimpleNamespace(master=master))
        assert output_root(session) == f"{default}/forkrank"
    assert write_version(spark.range(0), scratch_dir + "/shared").count() == 0
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, folder: os.makedirs(folder))  # no file reaches the driver
    with pytest.raises(FileNotFoundError):
        write_version(spark.range(3), scratch_dir + "/apart")
    assert current_version(spark, scratch_dir + "/apart") is None


@pytest.mark.parametrize("stream, batch", [
    (streams.stream_ingest_reviews, ingest.ingest_reviews), (streams.stream_ingest_tips, ingest.ingest_tips),
    (streams.stream_rate_tips, None), (streams.stream_daily_business_reviews, None), (streams.stream_tip_sentiment, None)])
def test_restarted_streams_equal_one_run(spark, split_source, stream, batch):
    source, arrive = split_source
    first = rows_of(stream(spark, source))
    assert rows_of(stream(spark, source)) == first
    arrive()
    result = stream(spark, source)
    if batch:
        assert rows_of(result) == rows_of(batch(spark, source))
    elif stream is streams.stream_rate_tips:
        columns = ["biz_ix", "user_ix", "text"]
        assert rows_of(result.select(columns)) == rows_of(text.rate_tips(spark, source).select(columns))
    else:
        assert result.count() > len(first)


def test_restarted_user_index_keeps_its_numbers(spark, split_source):
    source, arrive = split_source
    first = {r.user_id: r.user_ix for r in streams.stream_user_index(spark, source).collect()}
    arrive()
    second = {r.user_id: r.user_ix for r in streams.stream_user_index(spark, source).collect()}
    assert first.items() <= second.items() and sorted(second.values()) == list(range(len(second)))


def test_a_damaged_index_is_an_error(spark, split_source):
    source, arrive = split_source
    streams.stream_user_index(spark, source)
    table = streams._paths(spark, source, "user_index")["table"]
    for part in glob.glob(f"{table}/batch=*/part-*"):
        with open(part, "wb") as file:
            file.write(b"damaged")
    arrive()
    with pytest.raises(Exception):
        streams.stream_user_index(spark, source)


def test_line_separator_at_the_end_is_a_token(spark):
    row = spark.range(1).select(X.tokenize(F.lit("ok \x85")).alias("t"), X.text_ngrams(F.lit("ok \x85"), 1).alias("g")).first()
    assert row.t == ["ok", "\x85"] and row.g == ["ok", "\x85"]


def documents(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, doc string").select("doc_id", F.parse_json("doc").alias("v"))


def test_flattened_names_never_collide(spark, scratch_dir):
    flat = flatten_records(documents(spark, '{"a_b":"1","a":{"b":"2"},"City":"x","city":"y","doc_id":"z"}'), "v", keep=["doc_id"])
    flat.write.parquet(scratch_dir + "/flat")
    assert sorted(map(str, flat.first().asDict().values())) == ["0", "1", "2", "x", "y", "z"]


def test_many_keys_are_flattened(spark):
    text = "{" + ",".join(f'"k{i}":"{i}"' for i in range(1500)) + "}"
    assert len(flatten_records(documents(spark, text), "v").columns) == 1500


def test_json_lines_round_trip(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1), ("é", None)], "name string, n long")
    rows.write.option("ignoreNullFields", "false").json(scratch_dir + "/lines")
    assert rows_of(io.read_json_lines(spark, scratch_dir + "/lines", rows.schema)) == rows_of(rows)
    assert io.sql_over(spark, "select count(*) n from people where n = 1", people=rows).first().n == 1
