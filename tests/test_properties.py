"""Properties: a single object reads like a one-element list; repeats change nothing."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citelens.operators import records

MEMBERS = "archive string, name string, year int, content binary"
names = st.text(alphabet="abcdefgh ", min_size=1, max_size=6)


def member(i, head, doc_extra):
    # A made-up record; only the fields under test are filled.
    doc = {"abstracts-retrieval-response": {"item": {"bibrecord": {"head": head}}, **doc_extra}}
    return ("records_2020.zip", f"2020/{i:09d}", 2020, bytearray(json.dumps(doc).encode()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(author=st.fixed_dictionaries({"@seq": st.integers(1, 50).map(str), "@auid": names}),
       org=names, keyword=names)
def test_single_object_equals_one_element_list(spark, author, org, keyword):
    bare = {"author-group": {"author": author, "affiliation": {"organization": {"$": org}}},
            "correspondence": {"affiliation": {"organization": {"$": org}}}}
    listed = {"author-group": [{"author": [author], "affiliation": {"organization": [{"$": org}]}}],
              "correspondence": [{"affiliation": {"organization": [{"$": org}]}}]}
    rows = [member(1, bare, {"authkeywords": {"author-keyword": {"$": keyword}}}),
            member(2, listed, {"authkeywords": {"author-keyword": [{"$": keyword}]}})]
    recs = records.enveloped(spark.createDataFrame(rows, MEMBERS))

    def by_id(df):
        return {r[0]: tuple(r)[1:] for r in df.collect()}

    for op in (records.record_authors, records.record_correspondence, records.record_keywords,
               records.author_count):
        got = by_id(op(recs))
        assert got["000000001"] == got["000000002"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(copies=st.integers(1, 4))
def test_repeated_members_change_nothing(spark, copies):
    head = {"author-group": {"author": [{"@seq": "1"}, {"@seq": "4"}]}}
    rows = [member(1, head, {})] * copies + [member(2, head, {})]
    got = sorted(tuple(r) for r in records.author_count(records.enveloped(spark.createDataFrame(rows, MEMBERS)))
                 .collect())
    assert got == [("000000001", 4), ("000000002", 4)]
