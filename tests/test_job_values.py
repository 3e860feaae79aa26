"""Whole jobs over small stored tables: every expected row is worked out by hand."""

import json
from datetime import date, datetime

from citelens.operators import pages, records
from citelens.plans import jobs_features, jobs_pages, jobs_records, jobs_streams
from citelens.sources.messages import MESSAGE_SCHEMA
from tests.test_impact import RESPONSES
from tests.test_pages import fetches
from tests.test_records import MEMBERS, member, record, sample_members

FEATURES = ("id string, publicDate string, source string, coAuthorship string, citationCount string, refCount string, "
            "Class string, source_file string")


def plain(rows):
    return [json.loads(json.dumps(r.asDict(recursive=True), default=str)) for r in rows]


def one_record(spark, **parts):
    return records.enveloped(spark.createDataFrame([member("2019/7", record(**parts))], MEMBERS))


def test_classifications_creators_areas_and_history(spark):
    r = one_record(spark, **{"subject-areas": {"subject-area": [{"$": "Eng", "@code": "2200", "@abbrev": "ENGI"}, {"$": "Physics"}]}})
    assert [tuple(x) for x in records.record_classifications(r).orderBy("pos").collect()] == [
        ("7", 0, "ASJC", ["2300"]), ("7", 1, "SUBJABBR", ["ENGI", "PHYS"])]
    assert [tuple(x) for x in records.record_creators(r).collect()] == [("7", 0, "One A.", "a1", "")]
    assert [tuple(x) for x in records.record_subject_areas(r).orderBy("pos").collect()] == [
        ("7", 0, "Eng", "2200", "ENGI"), ("7", 1, "Physics", "", "")]
    assert plain(records.record_history(r).collect()) == [
        {"id": "7", "external_source": "", "day": "", "month": "", "year": "2019", "timestamp": ""}]


def test_the_seven_sections_of_a_document(spark, scratch):
    sample_members(spark).write.parquet(f"{scratch}/record_files.parquet")
    found = {r["id"]: r for r in plain(jobs_records.ingest_records_job(spark, scratch).collect())}
    assert found.keys() == {"000000001", "000000002", "000000003", "000000004"}
    one = found["000000001"]
    assert one["status"] == "ok" and found["000000003"]["status"] == "bad_seq"
    assert one["affiliations"]["stats"] == {"num_affiliations": 3, "num_university": 1, "num_country": 3, "num_city": 3}
    assert one["affiliations"]["tree"][0] == {"country": "Spain", "city": "Portmere", "names": ["University of X"], "hrefs": ["h1"]}
    assert [(a["seq"], a["country"], a["organizations"]) for a in one["head"]["authors"]] == [
        ("1", "Spain", ["Dept A", "Univ A"]), ("3", "Spain", ["Dept A", "Univ A"]), ("1", "Chile", ["Institute B"])]
    head = {k: one["head"][k] for k in ("author_count", "title", "abstract", "public_date", "publisher")}
    assert head == {"author_count": 3, "title": "T", "abstract": "Abs", "public_date": "2019-02-28", "publisher": "P Press"}
    assert one["item_info"] == {"doi": "10.5555/x.1", "external_source": "", "created_timestamp": ""}
    assert one["tail"]["ref_count"] == 7 and one["tail"]["references"][0]["author_names"] == ["R1", "R2"]
    assert one["coredata"]["links"][2] == {"pos": 2, "rel": "cited-by", "href": "c"} and one["coredata"]["creators"][0]["auid"] == "a1"
    assert one["keywords"] == ["Kw One"] and one["subject_areas"] == [{"pos": 0, "name": "Eng", "code": "2200", "abbrev": "ENGI"}]


def test_quarterly_totals_of_records(spark, scratch):
    def dated(year, **parts):
        return record(head={"source": {"publicationdate": {"year": str(year), "month": "5", "day": "2"}}}, **parts)

    unknown = dated(2020)
    unknown["abstracts-retrieval-response"]["item"]["bibrecord"]["item-info"] = {}
    rows = [member("2019/1", dated(2019)), member("2020/2", dated(2019), archive="records_2020.zip", year=2020),
            member("2020/3", unknown, archive="records_2020.zip", year=2020)]
    spark.createDataFrame(rows, MEMBERS).write.parquet(f"{scratch}/record_files.parquet")
    body = json.dumps({"search-results": {"entry": [{"citedby-count": "4"}]}})
    spark.createDataFrame([("10.5555/x.1", 200, datetime(2024, 1, 1), body)], RESPONSES).write.parquet(
        f"{scratch}/citation_responses.parquet")
    # Each archive year has its own maxima, so a record that holds all three scores 7; without a citation count there is no score.
    assert {tuple(r) for r in jobs_records.records_to_quarterly_job(spark, scratch).collect()} == {
        (a, c, *rest) for c in ("ENGI", "PHYS") for a, *rest in ((2019, 2019, 2, 7.0, 1), (2020, 2019, 2, 7.0, 1), (2020, 2020, 2, None, 1))}


def test_quarterly_totals_of_pages(spark, scratch):
    fetches(spark).write.parquet(f"{scratch}/page_fetches.parquet")
    spark.createDataFrame([("N0007",) + (None,) * 7], FEATURES).write.parquet(f"{scratch}/paper_features.parquet")
    # The three usable cards lead to one article page, which holds all maxima: 1.5 * 7 each.
    assert {tuple(r) for r in jobs_pages.pages_to_quarterly_job(spark, scratch).collect()} == {
        ("MEDI", 2020, 1, 21.0, 2), ("UNKNOWN", 2020, 1, 10.5, 1)}


def test_cards_are_stored_by_subject_and_year_and_replaced(spark, scratch):
    fetches(spark).write.parquet(f"{scratch}/page_fetches.parquet")
    for _ in range(2):
        cards = jobs_pages.write_card_partitions_job(spark, scratch).collect()
        assert sorted((r.subject, r.year, r.title) for r in cards) == sorted(
            [("cancer", 2020, f"Title & {k}") for k in [*range(10), 0, 1]] + [("ocean-sciences", 2019, "Title & 0")])
        first = next(r for r in cards if r.subject == "ocean-sciences")
        assert (first.link, first.authors, first.publication_date) == ("https://j.example.org/articles/a0", ["Zoë Ñ", "B"], "02 Jan 2020")


def test_trends_straight_from_features(spark, scratch):
    rows = [("1", "01/02/2019", "1", "2", "4", "8", "A", "f"), ("2", "01/08/2019", "1", "1", "2", "4", "A", "f")]
    spark.createDataFrame(rows, FEATURES).write.parquet(f"{scratch}/paper_features.parquet")
    got = {(r.year, r.quarter): tuple(r)[3:] for r in jobs_features.feature_trends_job(spark, scratch).collect()}
    assert len(got) == 24 and got[2018, 4] == (None, None, None)
    assert got[2019, 1] == (7.0, 1, 7.0) and got[2019, 2] == (7.0, None, 14.0)  # carried forward
    assert got[2019, 3] == (3.5, 1, 17.5) and got[2023, 4] == (3.5, None, 17.5 + 17 * 3.5)


def message(topic, offset, paper, hour=0):
    return (topic, 0, offset, datetime(2024, 1, 1, hour), json.dumps(paper).encode())


def test_topics_are_drained_by_year_and_united_with_files(spark, scratch):
    paper = {"id": "1", "publicDate": "03/04/2020", "source": 1, "coAuthorship": 2, "citationCount": "5", "refCount": 6, "Class": "MEDI"}
    messages = [message("records-2020", 0, paper), message("records-2021", 0, paper | {"id": "2", "citationCount": None}),
                message("records-2021", 1, paper | {"citationCount": 9}, hour=1), message("articles", 0, [paper | {"id": "N0001"}])]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(f"{scratch}/feature_messages.parquet")
    rows = [("1", "01/01/2019", "1", "1", "1", "1", "['ARTS']", "f"), ("3", "5/6/2019", "1.5", "1", "N/A", "", "[]", "f")]
    spark.createDataFrame(rows, FEATURES).write.parquet(f"{scratch}/paper_features.parquet")
    day = date(2020, 4, 3)
    assert {tuple(r) for r in jobs_streams.drain_topics_job(spark, scratch).collect()} == {
        (2020, 0, 0, "1", day, 2, 5, 6), (2021, 0, 0, "2", day, 2, None, 6), (2021, 0, 1, "1", day, 2, 9, 6)}
    united = {r["id"]: r for r in plain(jobs_streams.union_feature_sources_job(spark, scratch).collect())}
    assert {k: (r["origin"], r["citation_count"], r["classes"]) for k, r in united.items()} == {
        "1": ("stream", 9, ["MEDI"]), "2": ("stream", None, ["MEDI"]), "N0001": ("stream", 5, ["MEDI"]), "3": ("file", None, [""])}


def test_records_are_published_on_their_years_topic(spark, scratch):
    rows = [("1", "01/01/2019", "1", "2", "3", "4", "['ARTS', 'MEDI']", "features_records_2020.csv")] * 2 + [
        ("N0001", "01/01/2019", "1.5", "2", "3", "4", "MEDI", "features_articles_1.csv")]
    spark.createDataFrame(rows, FEATURES).write.parquet(f"{scratch}/paper_features.parquet")
    (row,) = jobs_streams.publish_records_job(spark, scratch).collect()
    assert row.topic == "records-2020" and json.loads(row.value) == {
        "id": "1", "publicDate": "01/01/2019", "source": 1.0, "coAuthorship": 2, "citationCount": 3, "refCount": 4,
        "Class": ["ARTS", "MEDI"]}


def test_recommended_articles(spark):
    cards = "".join(f'<article class="c-article-recommendations-card"><h3 class="c-article-recommendations-card__heading">'
                    f'<a class="c-article-recommendations-card__link" href="/r{k}"> More {k} </a></h3></article>' for k in range(2))
    page = f'<header>a</header><header>b</header><section aria-labelledby="inline-recommendations">{cards}</section>'
    table = fetches(spark).where("fetch_id = 10").drop("html").selectExpr("*", f"'{page}' AS html")
    rows = pages.article_recommendations(pages.article_details(table)).orderBy("pos").collect()
    assert [(r.title, r.link) for r in rows] == [("More 0", "/r0"), ("More 1", "/r1")]
