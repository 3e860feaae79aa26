"""Inputs with odd spelling: kept as they are, or rejected for what they are."""

import json

from citelens import config
from citelens.operators import articles, records
from citelens.plans import jobs_streams
from citelens.streaming import decode


def outcomes(spark, texts):
    rows = [(f"2020/{k}", "records_2020.zip", 2020, t) for k, t in enumerate(texts)]
    files = spark.createDataFrame(rows, "name string, archive string, year int, content binary")
    return {int(r.id): r.outcome for r in records.parse_members(files).select("id", "outcome").collect()}


def test_records_are_one_json_value_with_an_object(spark):
    good = json.dumps({"abstracts-retrieval-response": {"coredata": {}}})
    found = outcomes(spark, [good.encode(), (good + " junk").encode(), b'{"abstracts-retrieval-response": null}',
                             b'{"abstracts-retrieval-response": "text"}', b"\xff\xfe" + good.encode("utf-16-le") + b"\x00\xd8",
                             (good + "] junk").encode(), (good + ", 1").encode(), b'{"abstracts-retrieval-response": {"a": 1, "a": 2}}'])
    assert found == {0: "ok", 1: "invalid_json", 2: "no_envelope", 3: "no_envelope", 4: "invalid_json", 5: "invalid_json",
                     6: "invalid_json", 7: "ok"}


def test_messages_with_trailing_text_hold_no_feature(spark):
    rows = [("t", 0, k, None, v) for k, v in enumerate([b'{"id": "1"}', b'{"id": "2"} x', b'[{"id": "3"}, {"id": "4"}]'])]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert sorted(r.id for r in decode.decode_messages(messages).collect()) == ["1", "3", "4"]


def test_replayed_numbers_keep_their_spelling(spark):
    values = [r'{"id": 1e3, "publicDate": "a \" : 5 \\", "source" : 1.50, "coAuthorship":-0, "citationCount": 12E+2, "Class": ["A : 1", "2"]}',
              '[{"id": "007", "refCount": 1.0}, 5, {"id": 17, "source": null, "Class": "x: 1"}]', '"text 12: 3"', '{"id": "9: 1"}']
    rows = [("t", 0, k, None, v.encode()) for k, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    found = {(r.offset, r.pos): tuple(r)[4:] for r in decode.raw_features(messages).collect()}
    assert found == {
        (0, 0): ("1e3", 'a " : 5 \\', "1.50", "-0", "12E+2", None, '["A : 1","2"]'), (1, 0): ("007", None, None, None, None, "1.0", None),
        (1, 2): ("17", None, None, None, None, None, "x: 1"), (3, 0): ("9: 1", None, None, None, None, None, None)}


def test_ids_are_written_in_plain_digits(spark):
    given = ["1e3", "12", '"1000.0"', '"1E3"', "1.5e0", "2e20", '"N0001"', "null"]
    rows = [("t", 0, k, None, f'{{"id": {v}}}'.encode()) for k, v in enumerate(given)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    found = [r.id for r in decode.decode_messages(messages).orderBy("offset").collect()]
    assert found == ["1000", "12", "1000.0", "1E3", "1.5", "200000000000000000000", "N0001", None]


def test_a_second_drain_decodes_nothing_again(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = jobs_streams.drain_incremental_job(spark, folder).count()
    stored = f"{config.lasting_area(spark, 'drain_incremental', folder)}/features"
    files = set(spark.read.option("recursiveFileLookup", True).parquet(stored).inputFiles())
    assert jobs_streams.drain_incremental_job(spark, folder).count() == first
    assert set(spark.read.option("recursiveFileLookup", True).parquet(stored).inputFiles()) == files


def test_listing_work_names_address_and_file(spark):
    pages = spark.createDataFrame([(1, "u", 200, None, "cancer", 2018, "<p>")], "fetch_id long, url string, status int, "
                                  "fetched_at timestamp, subject string, year int, html string")
    asked = spark.createDataFrame([("cancer", 2018), ("cell biology", 2019)], "subject string, year int")
    found = {r.year: r for r in articles.listing_work(pages, asked).collect()}
    assert not found[2018].pending and found[2019].pending and found[2018].file_name == "research_cancer_2018.json"
    assert found[2019].url.endswith("subject=cell%20biology&order=relevance&date_range=2019-2019")
    assert articles.listing_work(pages, asked, date_range=False).first().url.endswith("order=relevance")
