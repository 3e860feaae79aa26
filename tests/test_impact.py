"""Countries, keywords, institutions, journals and best papers: rows worked out by hand."""

from citelens.operators import impact, records, scoring
from tests.test_records import MEMBERS, member

RESPONSES = "doi string, status int, fetched_at timestamp, body string"


def paper(doi, year="2020", countries=(), institutions=(), keywords=(), classes=("ENGI",), journal=None, references=()):
    """A made-up record with the parts that these reports read."""
    affiliations = [{"affiliation-country": c} for c in countries] + [{"affilname": i} for i in institutions]
    return {"abstracts-retrieval-response": {
        "affiliation": affiliations[0] if len(affiliations) == 1 else affiliations,
        "authkeywords": {"author-keyword": [{"$": k} for k in keywords]},
        "coredata": {"prism:publicationName": journal},
        "item": {"bibrecord": {
            "head": {"source": {"publicationdate": {"year": year}},
                     "enhancement": {"classificationgroup": {"classifications": {"@type": "SUBJABBR", "classification": list(classes)}}}},
            "item-info": {"itemidlist": {"ce:doi": doi}},
            "tail": {"bibliography": {"reference": [
                {"ref-info": {"ref-sourcetitle": t, "ref-publicationyear": {"@first": y}}} for t, y in references]}}}}}}


def tables(spark, papers, counts):
    rows = [member(f"2020/{k}", p) for k, p in enumerate(papers)]
    members = spark.createDataFrame(rows + rows[:1], MEMBERS)  # one copy of a member
    bodies = [(doi, 200, None, '{"search-results": {"entry": [{"citedby-count": "%d"}]}}' % n) for doi, n in counts.items()]
    return records.enveloped(members), spark.createDataFrame(bodies, RESPONSES)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_country_pairs(spark):
    papers = [paper("a", countries=["Spain", "Chile", "Åland", "Spain", " ", None]), paper("b", countries=["Chile", "Spain"]),
              paper("c", countries=["Chile"]), paper(None, year=None, countries=["Spain", "Chile"]), paper("d", countries=[])]
    papers[1]["abstracts-retrieval-response"]["affiliation"].append("no object")
    got = found(impact.country_collaboration(*tables(spark, papers, {"a": 5, "c": 9})))
    assert got == [("Chile", "Spain", 2020, 2, 5), ("Chile", "Spain", None, 1, 0), ("Chile", "Åland", 2020, 1, 5),
                   ("Spain", "Åland", 2020, 1, 5)]


def test_keywords_ignore_case_and_spacing(spark):
    papers = [paper("a", keywords=["Deep  Learning", "deep learning ", "", "Café"]),
              paper("b", keywords=["\tDEEP learning", "cafe", " "]), paper("a", year="2021", keywords=["Café"])]
    got = found(impact.keyword_impact(*tables(spark, papers, {"a": 5})))
    assert got == [("cafe", 2020, 1, 0), ("café", 2020, 1, 5), ("café", 2021, 1, 5), ("deep learning", 2020, 2, 5)]


def test_institutions_are_compared_within_class_and_year(spark):
    papers = [paper("a", institutions=["X", "X", "Y"]), paper("b", institutions=["X"], classes=["ENGI", "ARTS", "ENGI"]),
              paper("c", institutions=["Y"], classes=["MEDI"]), paper("none", institutions=["X"]),
              paper("a", institutions=["Z"], year=None), paper("a", institutions=["Z"], classes=[])]
    got = found(impact.institution_impact(*tables(spark, papers, {"a": 3, "b": 1, "c": 0})))
    # ENGI expects 2 citations, ARTS 1 and MEDI 0.
    assert got == [("X", 2, 4, (1.5 + (0.5 + 1) / 2) / 2, 1), ("Y", 2, 3, (1.5 + 1) / 2, 1)]


def test_h_index(spark):
    rows = [("a", n) for n in (10, 8, 5, 4, 3)] + [("b", n) for n in (25, 8, 5, 3, 3)] + [("c", 0), ("d", 7)] + [("e", 2)] * 5
    got = found(impact.h_index(spark.createDataFrame(rows, "who string, citation_count int"), "who"))
    assert got == [("a", 4), ("b", 3), ("c", 0), ("d", 1), ("e", 2)]


def test_journal_impact_factors(spark):
    papers = [paper("a", "2018", journal="J One"), paper("b", "2019", journal="j  ONE "), paper("c", "2019", journal="Two"),
              paper("d", "2020", journal=None, references=[("J one", "2019"), ("J one", "2019"), ("J one", "2017"), ("two", "2018"),
                                                           (None, "2019"), ("J one", "c. 2019"), ("J one", "2020")]),
              paper("e", "2019", journal="", references=[("J ONE", "2018")])]
    got = found(impact.journal_impact_factor(tables(spark, papers, {"a": 0})[0]))
    # 2021 has no records, so no journal has a factor then.
    assert got == [("j one", 2019, 1, 1, 1.0), ("j one", 2020, 2, 2, 1.0), ("two", 2020, 1, 1, 1.0)]


def test_best_papers_of_each_class_and_year(spark):
    columns = "id string, publicDate string, source string, coAuthorship string, citationCount string, refCount string, Class string"
    rows = [("3", "01/01/2020", "1", "1", "10", "1", "['A', 'B', 'A']"), ("1", "01/05/2020", "1", "1", "10", "1", "A"),
            ("2", "01/05/2020", "1", "1", "20", "1", "A"), ("4", "01/05/2020", "1", "1", None, "1", "A"),
            ("5", None, "1", "1", "20", "1", "A"), ("6", "01/05/2021", "1", "1", "0", "1", "A")]
    best = scoring.top_papers(spark.createDataFrame(rows + rows, columns), n=2)
    assert [tuple(r)[:4] for r in best.orderBy("class_code", "year", "rank").collect()] == [
        ("A", 2020, 1, "2"), ("A", 2020, 2, "1"), ("A", 2021, 1, "6"), ("B", 2020, 1, "3")]
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2  # each task sends on no more than its own best
