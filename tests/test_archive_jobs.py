"""From zip archives to features and reports, with large records and folders in a plain session."""

import json
import os
import zipfile

import pyarrow as pa
import pytest

from citelens import config
from citelens.functions import variant
from citelens.operators import citations, records
from citelens.plans import jobs_archives
from citelens.sources import archives
from tests.test_impact import RESPONSES
from tests.test_pages import fetches
from tests.test_records import MEMBERS, member, record


def write_zip(folder, year, documents):
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(f"{folder}/records_{year}.zip", "w") as out:
        for name, content in documents.items():
            out.writestr(f"{year}/{name}", content)


def dated(year, month, **parts):
    """A made-up record of one class, published in the given month."""
    source = {"publicationdate": {"year": str(year), "month": str(month), "day": "1"}}
    classes = {"classificationgroup": {"classifications": {"@type": "SUBJABBR", "classification": "ENGI"}}}
    return json.dumps(record(head={"source": source, "enhancement": classes, **parts}))


def responses(spark, count):
    body = json.dumps({"search-results": {"entry": [{"citedby-count": str(count)}]}})
    return spark.createDataFrame([("10.5555/x.1", 200, None, body)], RESPONSES)


def test_each_archive_is_read_once(spark, scratch):
    inbox, area = f"{scratch}/inbox", f"{scratch}/area"
    assert jobs_archives.store_deliveries(spark, inbox, responses(spark, 4), area).count() == 0
    write_zip(inbox, 2018, {"1": dated(2018, 1), "2": "{", ".DS_Store": "x"})
    write_zip(inbox, 2019, {"3": dated(2019, 1)})
    assert jobs_archives.store_deliveries(spark, inbox, responses(spark, 4), area).count() == 2
    write_zip(inbox, 2020, {"4": dated(2020, 1), "5": ""})
    write_zip(inbox, 2018, {"9": dated(2018, 2)})  # known by its name, so not read again
    rows = jobs_archives.store_deliveries(spark, inbox, responses(spark, 6), area).collect()
    assert {(r.archive, r.name, r.id, r.delivery, r.citation_count) for r in rows} == {
        ("records_2018.zip", "2018/1", "1", 1, 4), ("records_2019.zip", "2019/3", "3", 1, 4), ("records_2020.zip", "2020/4", "4", 2, 6)}
    files = set(spark.read.option("recursiveFileLookup", True).parquet(area).inputFiles())
    assert jobs_archives.store_deliveries(spark, inbox, responses(spark, 6), area).count() == 3
    assert set(spark.read.option("recursiveFileLookup", True).parquet(area).inputFiles()) == files
    rejects = spark.read.parquet(f"{area}/members").where("status <> 'ok'")
    assert {(r.name, r.status) for r in rejects.collect()} >= {("2018/2", "invalid_json")}


def test_members_of_a_chunk_are_handed_on_in_parts(scratch):
    write_zip(scratch, 2018, {f"{i:03}": "x" * 1_000_000 for i in range(12)})
    chunk = pa.RecordBatch.from_pylist([{"year": 2018, "path": f"{scratch}/records_2018.zip", "first": 0, "last": 11}])
    parts = list(archives._read_chunks(iter([chunk])))
    assert [n for part in parts for n in part["name"].to_pylist()] == [f"2018/{i:03}" for i in range(12)]
    assert max(part.nbytes for part in parts) < 6_000_000


def test_a_delivery_cut_off_is_written_anew(spark, scratch, monkeypatch):
    write_zip(f"{scratch}/inbox", 2018, {"1": dated(2018, 1)})
    with monkeypatch.context() as patch:
        patch.setattr(jobs_archives, "archive_members", lambda found: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs_archives.store_deliveries(spark, f"{scratch}/inbox", responses(spark, 4), f"{scratch}/area")
    rows = jobs_archives.store_deliveries(spark, f"{scratch}/inbox", responses(spark, 4), f"{scratch}/area").collect()
    assert [(r.name, r.delivery) for r in rows] == [("2018/1", 1)]


def test_report_from_archives_and_pages(spark, scratch):
    write_zip(f"{scratch}/inbox", 2022, {"1": dated(2022, 8), "2": dated(2017, 2)})
    write_zip(f"{scratch}/inbox", 2023, {"3": dated(2022, 11), "4": dated(2022, 11)})
    pages = fetches(spark)
    yearly = jobs_archives.full_impact_report(spark, f"{scratch}/inbox", responses(spark, 4), pages, f"{scratch}/area")
    got = {(r.class_code, r.year): r.total_score for r in yearly.collect()}
    articles = {}
    for r in spark.read.parquet(f"{scratch}/area/article_totals").where("year is not null").collect():
        articles[r.class_code, r.year] = articles.get((r.class_code, r.year), 0) + (r.total_score or 0)
    # Every record holds all maxima of its archive year: 10 * (0.4 + 0.2 + 0.1) = 7.  The third quarter of 2022
    # has one record, the fourth two, and all of 2023 repeats the fourth.  The record of 2017 lies outside the grid.
    want = {("ENGI", year): 0.0 for year in range(2018, 2022)} | {("ENGI", 2022): 7.0 + 14.0, ("ENGI", 2023): 4 * 14.0}
    assert articles and got == {k: round(want.get(k, 0) + articles.get(k, 0), 4) for k in want.keys() | articles.keys()}
    written = spark.read.option("header", True).csv(f"{scratch}/area/yearly")
    assert written.columns == ["Class", "Year", "Total Score"] and written.count() == len(got)


def test_large_records_keep_their_features(spark, monkeypatch):
    documents = [record(), record(head={"abstracts": "long " * 500}), {"abstracts-retrieval-response": {"item": {"bibrecord": {"tail": {}}}}},
                 {"abstracts-retrieval-response": {"item": {"bibrecord": {"tail": None}}}}, {"abstracts-retrieval-response": "text"}, [1]]
    rows = [member(f"2019/{k}", d, encoding=("utf-8", "utf-16", "bom")[k % 3]) for k, d in enumerate(documents)]
    rows += [("records_2019.zip", f"2019/{k}", 2019, bytearray(t)) for k, t in ((7, b'{"a": 1} x'), (8, b'{"a": NaN}'))]

    def features():
        members = spark.createDataFrame(rows, MEMBERS)
        return sorted(map(str, citations.checked_record_features(members, responses(spark, 4)).collect()))

    small = features()
    monkeypatch.setattr(variant, "PARSED_TEXT_BYTES", 1)
    assert features() == small
    monkeypatch.undo()
    assert records.reduced_record(b'{"a": NaN}') is None


def test_copies_are_removed_by_name(spark):
    rows = [("a", "1", 1, bytearray(b"x")), ("a", "1", 1, bytearray(b"x")), ("a", "2", 1, bytearray(b"y")), ("b", "1", 1, bytearray(b"z"))]
    members = spark.createDataFrame(rows, MEMBERS)
    for names in (0, 10):
        assert sorted((r.archive, r.name) for r in archives.once_each(members, names).collect()) == [("a", "1"), ("a", "2"), ("b", "1")]
    plan = archives.once_each(members)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_folders_stay_the_same_within_a_session(spark):
    first = config.lasting_area(spark, "job", "/in")
    spark.range(1).checkpoint()
    assert config.lasting_area(spark, "job", "/in/") == first
