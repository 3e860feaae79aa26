import io
import json
import zipfile

from citelens.operators import citations, records
from citelens.sources import archives

MEMBERS = "archive string, name string, year int, content binary"


def record(**head_parts):
    """A made-up bibliographic record; keyword arguments replace parts of it."""
    head = {
        "author-group": [
            {"affiliation": {"@afid": "1", "@dptid": "9", "country": "Spain",
                             "organization": [{"$": "Dept A"}, {"$": "Univ A"}]},
             "author": [{"@seq": "1", "@auid": "a1", "preferred-name": {"ce:indexed-name": "One A."}},
                        {"@seq": "3", "@auid": "a3", "preferred-name": {"ce:indexed-name": "Three C."}}]},
            {"affiliation": {"@afid": "2", "country": "Chile", "organization": {"$": "Institute B"}},
             "author": {"@seq": "1", "@auid": "a1", "preferred-name": {"ce:indexed-name": "One A."}}},
        ],
        "enhancement": {"classificationgroup": {"classifications": [
            {"@type": "ASJC", "classification": [{"$": "2300"}]},
            {"@type": "SUBJABBR", "classification": ["ENGI", {"$": "PHYS"}]},
        ]}},
        "source": {"publicationdate": {"year": "2019", "month": "2", "day": "28"},
                   "website": [{"ce:e-address": {"$": "https://w1.example.com"}}, {"ce:e-address": {"$": "w2"}}],
                   "publisher": {"publishername": "P Press"}},
        "citation-title": "T", "abstracts": "Abs",
        "correspondence": {"affiliation": {"organization": {"$": "Only Org"}},
                           "person": {"ce:given-name": "G", "ce:surname": "S"}},
    }
    head.update(head_parts.pop("head", {}))
    doc = {
        "affiliation": [
            {"affilname": "University of X", "affiliation-city": "Portmere", "affiliation-country": "Spain", "@href": "h1"},
            {"affilname": "X Institute", "affiliation-city": "Portmere", "affiliation-country": "Chile", "@href": "h2"},
            {"affilname": "University of X", "affiliation-country": None, "@href": "h3"},
            "not an object",
        ],
        "authkeywords": {"author-keyword": {"$": "Kw One"}},
        "subject-areas": {"subject-area": {"$": "Eng", "@code": "2200", "@abbrev": "ENGI"}},
        "idxterms": None,
        "coredata": {"dc:title": "T", "link": [{"@rel": "self", "@href": "s"}, {"@rel": "record-page", "@href": "r"},
                                               {"@rel": "cited-by", "@href": "c"}],
                     "dc:creator": {"author": {"@auid": "a1", "preferred-name": {"ce:indexed-name": "One A."}}}},
        "item": {"bibrecord": {
            "head": head,
            "item-info": {"itemidlist": {"ce:doi": "10.5555/x.1"}, "history": {"date-created": {"@year": "2019"}}},
            "tail": {"bibliography": {"@refcount": "7", "reference": {
                "@id": "1", "ref-fulltext": "F", "ref-info": {"ref-authors": {"author": [
                    {"ce:indexed-name": "R1"}, {"ce:indexed-name": "R2"}]}}}}},
        }},
    }
    doc.update(head_parts)
    return {"abstracts-retrieval-response": doc}


def member(name, doc, encoding="utf-8", archive="records_2019.zip", year=2019):
    text = json.dumps(doc, ensure_ascii=False)
    if encoding == "utf-16":
        data = b"\xff\xfe" + text.encode("utf-16-le")
    elif encoding == "bom":
        data = b"\xef\xbb\xbf" + text.encode("utf-8")
    else:
        data = text.encode(encoding)
    return (archive, name, year, bytearray(data))


def sample_members(spark):
    rows = [
        member("2019/000000001", record()),
        member("2019/000000001", record()),  # an identical copy
        member("2019/000000002", record(head={"source": {"publicationdate": {"year": "2019", "month": "3"}}}),
               encoding="utf-16"),
        member("2019/000000003", {"abstracts-retrieval-response": {"item": {"bibrecord": {"head": {
            "author-group": {"author": {"@seq": " ", "@auid": "z", "ce:surname": "Zoé"}}}, "tail": None}}}},
               encoding="latin-1"),
        member("2019/000000004", record(), encoding="bom"),
        ("records_2019.zip", "2019/000000005", 2019, bytearray(b'{"abstracts-retrieval-response": {"a": ')),
        ("records_2019.zip", "2019/000000006", 2019, bytearray(b"[1, 2]")),
        ("records_2019.zip", "2019/000000007", 2019, bytearray(b"")),
        ("records_2019.zip", "2019/.DS_Store", 2019, bytearray(b"\x00\x01Bud1")),
        ("records_2019.zip", "__MACOSX/2019/._000000001", 2019, bytearray(b"\x00\x05")),
    ]
    return spark.createDataFrame(rows, MEMBERS)


def test_outcomes(spark):
    got = {r.id: r.outcome for r in records.parse_records(sample_members(spark)).collect()}
    assert got == {"000000001": "ok", "000000002": "ok", "000000003": "bad_seq", "000000004": "ok",
                   "000000005": "invalid_json", "000000006": "no_envelope", "000000007": "empty",
                   ".DS_Store": "junk", "._000000001": "junk"}


def test_decoding(spark):
    got = {r.name: (r.encoding, r.text[:25]) for r in archives.decode_documents(sample_members(spark)).collect()}
    assert got["2019/000000002"] == ("utf-16", '{"abstracts-retrieval-res')
    assert got["2019/000000003"][0] == "iso-8859-1"
    assert got["2019/000000004"] == ("utf-8", '{"abstracts-retrieval-res')
    assert "2019/000000007" not in got and "2019/.DS_Store" not in got


def test_head_fields(spark):
    recs = records.enveloped(sample_members(spark))
    counts = {r.id: r.author_count for r in records.author_count(recs).collect()}
    assert counts == {"000000001": 3, "000000002": 3, "000000003": None, "000000004": 3}
    classes = {r.id: r.classes for r in records.subject_classes(recs).collect()}
    assert classes["000000001"] == ["ENGI", "PHYS"] and classes["000000003"] == []
    dates = {r.id: (r.year, r.public_date) for r in records.publication_date(recs).collect()}
    assert str(dates["000000001"][1]) == "2019-02-28" and dates["000000002"] == (2019, None)
    authors = records.record_authors(recs).where("id = '000000001'").orderBy("group_pos", "author_pos").collect()
    assert [(a.group_pos, a.author_pos, a.seq, a.country) for a in authors] == [
        (0, 0, "1", "Spain"), (0, 1, "3", "Spain"), (1, 0, "1", "Chile")]
    assert authors[2].organizations == ["Institute B"]
    corr = records.record_correspondence(recs).where("id = '000000001'").first()
    assert corr.organizations == ["Only Org"] and corr.initials == ""
    src = records.record_source(recs).where("id = '000000001'").first()
    assert src.website == "https://w1.example.com" and src.pub_day == "28"


def test_tail_and_coredata(spark):
    recs = records.enveloped(sample_members(spark))
    refs = {r.id: r.ref_count for r in records.reference_count(recs).collect()}
    assert refs["000000001"] == 7 and refs["000000003"] is None
    ref = records.record_references(recs).where("id = '000000001'").first()
    assert (ref.pos, ref.ref_id, ref.title, ref.source_text) == (0, "1", "Title Not Available", "")
    ra = records.reference_authors(recs).where("id = '000000001'").first()
    assert (ra.author_names, ra.author_count, ra.collaborations) == (["R1", "R2"], 2, [])
    links = records.record_links(recs).where("id = '000000001'").orderBy("pos").collect()
    assert [x.is_cited_by for x in links] == [False, False, True]
    by_rel = records.record_links(recs, rel="self").where("id = '000000001'").orderBy("pos").collect()
    assert [x.is_cited_by for x in by_rel] == [True, False, False]
    core = records.record_coredata(recs).where("id = '000000003'").first()
    assert core.publication_name == "Publication Name Not Available"
    kw = {r.id: r.keywords for r in records.record_keywords(recs).collect()}
    assert kw["000000001"] == ["Kw One"] and kw["000000003"] == []
    terms = records.record_index_terms(recs).where("id = '000000001'").first()
    assert (terms.has_index_terms, terms.index_terms) == (False, [])


def test_affiliations(spark):
    recs = records.enveloped(sample_members(spark))
    tree = {(r.country, r.city): (r.names, r.hrefs)
            for r in records.affiliation_tree(recs).where("id = '000000001'").collect()}
    assert tree == {("Spain", "Portmere"): (["University of X"], ["h1"]),
                    ("Chile", "Portmere"): (["X Institute"], ["h2"]),
                    ("Unknown Country", "Unknown City"): (["University of X"], ["h3"])}
    stats = records.affiliation_stats(recs).where("id = '000000001'").first()
    assert tuple(stats)[1:] == (3, 1, 3, 3)


def test_citations_and_features(spark):
    members = sample_members(spark)
    responses = spark.createDataFrame([
        ("10.5555/x.1", 200, "2024-01-01 00:00:00", '{"search-results": {"entry": [{"citedby-count": "4"}]}}'),
        ("10.5555/x.1", 200, "2024-02-01 00:00:00", '{"search-results": {"entry": [{"citedby-count": 9}]}}'),
        ("10.5555/x.1", 500, "2024-03-01 00:00:00", "<html>error</html>"),
        ("10.5555/none", 200, "2024-03-01 00:00:00", '{"search-results": {"entry": [{"error": "x"}]}}'),
    ], "doi string, status int, fetched_at string, body string").selectExpr(
        "doi", "status", "cast(fetched_at as timestamp) fetched_at", "body")
    recs = records.enveloped(members)
    got = {r.id: r.citation_count for r in citations.attach_citations(recs, responses).collect()}
    assert got == {"000000001": 9, "000000002": 9, "000000003": None, "000000004": 9}
    assert citations.pending_citation_lookups(recs, responses).count() == 0
    feats, rejects = citations.record_features(members, responses)
    rows = {r.id: r for r in feats.collect()}
    assert set(rows) == {"000000001", "000000002", "000000004"}
    assert (rows["000000001"].co_authorship, rows["000000001"].ref_count, rows["000000001"].source) == (3, 7, 1.0)
    assert {r.id: r.reason for r in rejects.collect()} == {
        "000000003": "bad_seq", "000000005": "invalid_json", "000000006": "no_envelope"}


def test_distinct_authors(spark):
    recs = records.enveloped(sample_members(spark))
    got = {(r.class_code, r.year): r.distinct_authors for r in records.distinct_authors_by_class_year(recs).collect()}
    assert got == {("ENGI", 2019): 2.0, ("PHYS", 2019): 2.0}


def test_documents_have_seven_sections(spark):
    docs = records.normalized_documents(records.enveloped(sample_members(spark)))
    assert {"affiliations", "head", "item_info", "tail", "coredata", "keywords", "subject_areas"} <= set(docs.columns)
    assert docs.count() == 4


def test_read_archives_round_trip(spark, scratch):
    rows = [("2018/1", b"one"), ("2018/2", b"two"), ("2018/.DS_Store", b"\x00")]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in rows:
            zf.writestr(name, data)
    with open(f"{scratch}/records_2018.zip", "wb") as f:
        f.write(buf.getvalue())
    got = archives.read_archives(spark, scratch, years=range(2018, 2024)).collect()
    assert sorted((r.year, r.name, bytes(r.content)) for r in got) == sorted((2018, n, d) for n, d in rows)
    # Chunks of one member each still give every member exactly once.
    small = archives.read_archives(spark, scratch, years=[2018], chunk_bytes=1).collect()
    assert sorted((r.name, bytes(r.content)) for r in small) == sorted(rows)
    assert archives.read_archives(spark, scratch, years=[2019]).count() == 0


def test_ingest_profile(spark):
    responses = spark.createDataFrame(
        [("10.5555/x.1", 200, '{"search-results": {"entry": [{"citedby-count": "4"}]}}')],
        "doi string, status int, body string").selectExpr("doi", "status", "current_timestamp() fetched_at", "body")
    (row,) = citations.ingest_profile(sample_members(spark), responses).collect()
    assert row.asDict() == {"year": 2019, "members": 9, "junk": 2, "empty": 1, "invalid_json": 1, "no_envelope": 1,
                            "bad_seq": 1, "ok": 3, "with_doi": 3, "with_citation_count": 3}


def test_extractors_run_on_stored_parsed_records(spark, scratch):
    parsed = records.parse_members(sample_members(spark)).dropDuplicates(records.MEMBER_KEY)
    parsed.write.partitionBy("outcome").parquet(f"{scratch}/members")
    stored = records.stored_records(spark, f"{scratch}/members")
    fresh = records.enveloped(sample_members(spark))
    assert sorted(tuple(r) for r in records.author_count(stored).collect()) == sorted(
        tuple(r) for r in records.author_count(fresh).collect())
    plan = records.record_keywords(stored)._jdf.queryExecution().executedPlan().toString()
    assert "parseJson" not in plan
