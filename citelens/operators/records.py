"""Bibliographic records: parsing, classification and nested extraction.

Archive members are decoded and parsed once into a VARIANT column ``r``,
the value under the ``abstracts-retrieval-response`` envelope.  Every
extractor then projects that variant with built-in functions.  Copies of a
member are removed after the projection, on the narrow extracted columns,
so record bytes are never shuffled.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelens.functions import variant as V
from citelens.sources.archives import decode_bytes, decode_columns, is_junk, record_id, usable_members

ENVELOPE = "abstracts-retrieval-response"
HEAD = ("item", "bibrecord", "head")
TAIL = ("item", "bibrecord", "tail")
ITEM_INFO = ("item", "bibrecord", "item-info")
MEMBER_KEY = ["archive", "name"]
# Outcomes of members that are JSON objects under the envelope.
ENVELOPED = ("ok", "bad_seq")
# Defaults of absent text fields, as the record readers have always shown them.
NO_TITLE = "Title Not Available"
NO_PUBLICATION_NAME = "Publication Name Not Available"
UNKNOWN_COUNTRY = "Unknown Country"
UNKNOWN_CITY = "Unknown City"
# Word that marks a university among affiliation names (case-sensitive).
UNIVERSITY = "University"

R = "r"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "\\'") + "'"


def all_authors() -> str:
    """Every author entry of every author group, in document order."""
    g = V.fresh("g")
    return f"flatten(transform({V.as_list(V.get(R, *HEAD, 'author-group'))}, {g} -> {V.as_list(V.get(g, 'author'))}))"


def author_seqs() -> str:
    a = V.fresh("a")
    return f"transform({all_authors()}, {a} -> {V.text(a, '@seq', default=None)})"


# What is kept of a record too large for the parser: all that its features are made of.
KEPT_OF_LARGE = (
    (*HEAD, "author-group"), (*HEAD, "enhancement"), (*HEAD, "source"), (*HEAD, "citation-title"), ITEM_INFO,
    (*TAIL, "bibliography", "@refcount"), ("affiliation",), ("authkeywords",), ("subject-areas",),
    ("coredata", "prism:publicationName"), ("coredata", "dc:title"),
)


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def reduced_record(content: bytes) -> str | None:
    """A record's JSON with the parts of ``KEPT_OF_LARGE`` only; NULL when it is not one JSON value."""
    try:
        document = json.loads(decode_bytes(content), parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None
    record = document.get(ENVELOPE) if isinstance(document, dict) else None
    if not isinstance(record, dict):
        # Any small value with the same outcome: the envelope, if there is one, holds no record.
        return "{}"
    kept: dict = {}
    for path in KEPT_OF_LARGE:
        value, place = record, kept
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        if value is None:
            continue
        for key in path[:-1]:
            place = place.setdefault(key, {})
        place[path[-1]] = value
    if isinstance(record.get("item"), dict) and isinstance(record["item"].get("bibrecord"), dict) \
            and record["item"]["bibrecord"].get("tail") is not None:
        # A tail without a count is told apart from no tail.
        kept.setdefault("item", {}).setdefault("bibrecord", {}).setdefault("tail", {})
    return json.dumps({ENVELOPE: kept})


@F.pandas_udf(T.StringType())
def reduced_records(content: pd.Series) -> pd.Series:
    """:func:`reduced_record` of each row; rows passed as NULL cost nothing."""
    return content.map(lambda c: None if c is None else reduced_record(bytes(c)))


def parse_members(files: DataFrame) -> DataFrame:
    """Every member with its outcome, record id and parsed envelope ``r``.

    ``outcome`` is the first that applies: ``junk``, ``empty``,
    ``invalid_json`` (the decoded text is not one JSON value),
    ``no_envelope`` (not an object holding the envelope key), ``bad_seq``
    (an author with a missing, blank or non-integer ``@seq``), else ``ok``.
    Copies are not removed here.  Of a member above
    ``variant.PARSED_TEXT_BYTES``, ``r`` holds the parts of
    ``KEPT_OF_LARGE``: enough for its features, without its full texts.
    """
    _, text = decode_columns()
    large = F.octet_length("content") > V.PARSED_TEXT_BYTES
    text = F.when(large, reduced_records(F.when(large, F.col("content")))).otherwise(text)
    junk = is_junk("name")
    empty = F.octet_length("content") == 0
    staged = files.select(
        "archive", "name", "year", record_id("name").alias("id"),
        junk.alias("_junk"), empty.alias("_empty"),
        F.when(~junk & ~empty, text).alias("_text"),
    )
    envelope = f"try_variant_get(_v, '{V.path(ENVELOPE)}', 'variant')"
    staged = V.with_json(staged, F.col("_text"), "_v").drop("_text").withColumn(
        R, F.expr(f"CASE WHEN {V.is_object(envelope)} THEN {envelope} END"))
    s = V.fresh("s")
    bad_seq = F.expr(f"exists({author_seqs()}, {s} -> {s} IS NULL OR try_cast(trim({s}) AS INT) IS NULL)")
    outcome = (
        F.when(F.col("_junk"), "junk")
        .when(F.col("_empty"), "empty")
        .when(F.col("_v").isNull(), "invalid_json")
        .when(F.col(R).isNull(), "no_envelope")
        .when(bad_seq, "bad_seq")
        .otherwise("ok")
    )
    return staged.select("archive", "name", "year", "id", outcome.alias("outcome"), R)


def parse_records(files: DataFrame) -> DataFrame:
    """Outcome of every distinct member: parsed record or reject reason."""
    return parse_members(files).select("archive", "name", "id", "outcome").dropDuplicates(MEMBER_KEY)


def enveloped(files: DataFrame) -> DataFrame:
    """Non-junk, non-empty members with their outcome and parsed envelope.

    Copies and members that are not records are removed by the extractors
    after projecting (see :func:`per_record`); filtering on the outcome
    here would be pushed below the parse and evaluate it more than once.
    """
    return parse_members(usable_members(files))


def stored_records(spark, path: str) -> DataFrame:
    """Records from a parsed-member table written by the record parse job.

    The table holds the parsed envelope as a VARIANT column, partitioned by
    outcome; reading it gives the same shape as :func:`enveloped`, so every
    extractor runs on it without decoding or parsing the JSON again.
    """
    stored = spark.read.parquet(path)
    return stored.where(F.col("outcome").isin(*ENVELOPED)).select("archive", "name", "year", "id", "outcome", R)


def per_record(records: DataFrame, keep: tuple[str, ...] = (), only_enveloped: bool = True,
                **cols: str) -> DataFrame:
    """Project SQL expressions per member, drop copies, keep records.

    The outcome filter sits above the de-duplicating aggregate, so the
    optimizer cannot push it under the parse, which then runs once.
    """
    exprs = [F.expr(e).alias(k) for k, e in cols.items()]
    extra = [c for c in ("outcome",) if c not in keep]
    per = records.select(*MEMBER_KEY, "id", *extra, *keep, *exprs).dropDuplicates(MEMBER_KEY)
    if only_enveloped:
        per = per.where(F.col("outcome").isin(*ENVELOPED))
    return per.drop(*extra)


def _rows(records: DataFrame, array_expr: str, *columns: str) -> DataFrame:
    """One output row per element of a per-record array of structs."""
    per = per_record(records, _items=array_expr)
    return per.select("id", F.inline("_items")).select("id", *columns)


def _indexed(list_expr: str, fields: dict[str, str], var: str) -> str:
    """``transform`` of a list into structs with a 0-based ``pos``."""
    i = V.fresh("i")
    body = ", ".join(f"'{k}', {e}" for k, e in fields.items())
    return f"transform({list_expr}, ({var}, {i}) -> named_struct('pos', {i}, {body}))"


# Head: authors, classes, dates, correspondence, source.

def record_authors(records: DataFrame) -> DataFrame:
    """One row per author entry of each author group, with its group's affiliation."""
    g, a, gi, ai = V.fresh("g"), V.fresh("a"), V.fresh("gi"), V.fresh("ai")
    aff = V.get(g, "affiliation")
    fields = {
        "group_pos": gi,
        "author_pos": ai,
        "seq": V.text(a, "@seq"),
        "auid": V.text(a, "@auid"),
        "indexed_name": V.text(a, "preferred-name", "ce:indexed-name"),
        "afid": V.text(aff, "@afid"),
        "dptid": V.text(aff, "@dptid"),
        "country": V.text(aff, "country"),
        "organizations": V.dollar_values(V.get(aff, "organization")),
    }
    body = ", ".join(f"'{k}', {e}" for k, e in fields.items())
    expr = (f"flatten(transform({V.as_list(V.get(R, *HEAD, 'author-group'))}, ({g}, {gi}) -> "
            f"transform({V.as_list(V.get(g, 'author'))}, ({a}, {ai}) -> named_struct({body}))))")
    return _rows(records, expr, *fields)


def author_count_expr() -> str:
    """Highest ``@seq`` over all author groups; 0 without authors, NULL on a bad seq."""
    s, t = V.fresh("s"), V.fresh("s")
    seqs = author_seqs()
    return (f"CASE WHEN exists({seqs}, {s} -> {s} IS NULL OR try_cast(trim({s}) AS INT) IS NULL) THEN NULL "
            f"ELSE coalesce(array_max(transform({seqs}, {t} -> try_cast(trim({t}) AS INT))), 0) END")


def author_count(records: DataFrame) -> DataFrame:
    return per_record(records, author_count=author_count_expr()).select("id", F.col("author_count").cast("int"))


def classifications_list() -> str:
    return V.as_list(V.get(R, *HEAD, "enhancement", "classificationgroup", "classifications"))


def subject_classes_expr(scheme: str = "SUBJABBR") -> str:
    """Codes of every classification entry of ``scheme``, in document order."""
    c = V.fresh("k")
    chosen = f"filter({classifications_list()}, {c} -> {V.text(c, '@type', default=None)} = {_lit(scheme)})"
    d = V.fresh("k")
    return f"flatten(transform({chosen}, {d} -> {V.codes(V.get(d, 'classification'))}))"


def subject_classes(records: DataFrame) -> DataFrame:
    return per_record(records, classes=subject_classes_expr()).select("id", "classes")


def record_classifications(records: DataFrame) -> DataFrame:
    """One row per classification entry: its scheme and codes."""
    c = V.fresh("k")
    expr = _indexed(classifications_list(), {
        "type": V.text(c, "@type", default=None),
        "codes": V.codes(V.get(c, "classification")),
    }, c)
    return _rows(records, expr, "pos", "type", "codes")


def pubdate_text(*keys: str) -> str:
    return V.text(V.get(R, *HEAD, "source", "publicationdate"), *keys, default=None)


def publication_date_expr() -> str:
    """Date of the year, month and day parts; NULL without a day."""
    y, m, d = pubdate_text("year"), pubdate_text("month"), pubdate_text("day")
    return f"CASE WHEN {d} IS NULL THEN NULL ELSE try_to_date(concat_ws('-', {y}, {m}, {d}), 'yyyy-M-d') END"


def publication_date(records: DataFrame) -> DataFrame:
    per = per_record(records, year=f"try_cast({pubdate_text('year')} AS INT)", public_date=publication_date_expr())
    return per.select("id", "year", "public_date")


def record_correspondence(records: DataFrame) -> DataFrame:
    k = V.fresh("k")
    expr = _indexed(V.as_list(V.get(R, *HEAD, "correspondence")), {
        "organizations": V.dollar_values(V.get(k, "affiliation", "organization")),
        "given_name": V.text(k, "person", "ce:given-name"),
        "initials": V.text(k, "person", "ce:initials"),
        "surname": V.text(k, "person", "ce:surname"),
        "indexed_name": V.text(k, "person", "ce:indexed-name"),
    }, k)
    return _rows(records, expr, "pos", "organizations", "given_name", "initials", "surname", "indexed_name")


def record_source(records: DataFrame) -> DataFrame:
    website = f"try_element_at({V.as_list(V.get(R, *HEAD, 'source', 'website'))}, 1)"
    per = per_record(
        records,
        title=V.text(R, *HEAD, "citation-title"),
        abstract=V.text(R, *HEAD, "abstracts"),
        website=V.text(website, "ce:e-address", "$"),
        pub_year=V.text(R, *HEAD, "source", "publicationdate", "year"),
        pub_month=V.text(R, *HEAD, "source", "publicationdate", "month"),
        pub_day=V.text(R, *HEAD, "source", "publicationdate", "day"),
        publisher=V.text(R, *HEAD, "source", "publisher", "publishername"),
    )
    return per.drop("archive", "name")


# Item info and tail.

def doi_expr() -> str:
    return V.text(R, *ITEM_INFO, "itemidlist", "ce:doi", default=None)


def record_history(records: DataFrame) -> DataFrame:
    created = (*ITEM_INFO, "history", "date-created")
    per = per_record(
        records,
        external_source=V.text(R, *ITEM_INFO, "external-source"),
        day=V.text(R, *created, "@day"),
        month=V.text(R, *created, "@month"),
        year=V.text(R, *created, "@year"),
        timestamp=V.text(R, *created, "@timestamp"),
    )
    return per.drop("archive", "name")


def reference_count_expr() -> str:
    """Declared ``@refcount``: NULL without a tail, 0 without a count."""
    tail = V.get(R, *TAIL)
    count = V.text(tail, "bibliography", "@refcount", default=None)
    return (f"CASE WHEN NOT {V.is_present(tail)} THEN NULL WHEN {count} IS NULL THEN 0 "
            f"ELSE try_cast(trim({count}) AS INT) END")


def reference_count(records: DataFrame) -> DataFrame:
    return per_record(records, ref_count=reference_count_expr()).select("id", "ref_count")


def references_list() -> str:
    return V.as_list(V.get(R, *TAIL, "bibliography", "reference"))


def record_references(records: DataFrame) -> DataFrame:
    x = V.fresh("x")
    expr = _indexed(references_list(), {
        "ref_id": V.text(x, "@id"),
        "fulltext": V.text(x, "ref-fulltext"),
        "source_text": V.text(x, "ce:source-text"),
        "pub_year": V.text(x, "ref-info", "ref-publicationyear", "@first"),
        "title": V.text(x, "ref-info", "ref-title", "ref-titletext", default=_lit(NO_TITLE)),
        "source_title": V.text(x, "ref-info", "ref-sourcetitle"),
    }, x)
    return _rows(records, expr, "pos", "ref_id", "fulltext", "source_text", "pub_year", "title", "source_title")


def reference_authors(records: DataFrame) -> DataFrame:
    x = V.fresh("x")
    expr = _indexed(references_list(), {
        "author_names": V.texts(V.get(x, "ref-info", "ref-authors", "author"), "ce:indexed-name"),
        "collaborations": V.texts(V.get(x, "ref-info", "ref-authors", "collaboration"), "ce:text"),
    }, x)
    rows = _rows(records, expr, "pos", "author_names", "collaborations")
    return rows.select("id", "pos", "author_names", F.size("author_names").alias("author_count"), "collaborations")


# Core data, keywords, subject areas and index terms.

def record_coredata(records: DataFrame) -> DataFrame:
    per = per_record(
        records,
        srctype=V.text(R, "coredata", "srctype"),
        description=V.text(R, "coredata", "dc:description"),
        aggregation_type=V.text(R, "coredata", "prism:aggregationType"),
        url=V.text(R, "coredata", "prism:url"),
        title=V.text(R, "coredata", "dc:title"),
        article_number=V.text(R, "coredata", "article-number"),
        publication_name=V.text(R, "coredata", "prism:publicationName", default=_lit(NO_PUBLICATION_NAME)),
        identifier=V.text(R, "coredata", "dc:identifier"),
        publisher=V.text(R, "coredata", "dc:publisher"),
    )
    return per.drop("archive", "name")


def record_creators(records: DataFrame) -> DataFrame:
    a = V.fresh("a")
    expr = _indexed(V.as_list(V.get(R, "coredata", "dc:creator", "author")), {
        "preferred_name": V.text(a, "preferred-name", "ce:indexed-name"),
        "auid": V.text(a, "@auid"),
        "author_url": V.text(a, "author-url"),
    }, a)
    return _rows(records, expr, "pos", "preferred_name", "auid", "author_url")


# Position of the cited-by link among a record's links when no relation is named.
CITED_BY_POSITION = 2


def record_links(records: DataFrame, rel: str | None = None) -> DataFrame:
    """Links as (rel, href); ``is_cited_by`` marks the third link, or links of ``rel``."""
    x = V.fresh("l")
    expr = _indexed(V.as_list(V.get(R, "coredata", "link")), {
        "rel": V.text(x, "@rel"),
        "href": V.text(x, "@href"),
    }, x)
    rows = _rows(records, expr, "pos", "rel", "href")
    marked = (F.col("pos") == CITED_BY_POSITION) if rel is None else (F.col("rel") == F.lit(rel))
    return rows.withColumn("is_cited_by", marked)


def keywords_expr() -> str:
    k = V.fresh("w")
    return (f"transform({V.as_list(V.get(R, 'authkeywords', 'author-keyword'))}, "
            f"{k} -> coalesce({V.code_text(k)}, ''))")


def record_keywords(records: DataFrame) -> DataFrame:
    return per_record(records, keywords=keywords_expr()).select("id", "keywords")


def subject_areas_expr() -> str:
    s = V.fresh("s")
    return _indexed(V.as_list(V.get(R, "subject-areas", "subject-area")), {
        "name": V.text(s, "$"),
        "code": V.text(s, "@code"),
        "abbrev": V.text(s, "@abbrev"),
    }, s)


def record_subject_areas(records: DataFrame) -> DataFrame:
    return _rows(records, subject_areas_expr(), "pos", "name", "code", "abbrev")


def record_index_terms(records: DataFrame) -> DataFrame:
    m = V.fresh("m")
    per = per_record(
        records,
        has_index_terms=V.is_present(V.get(R, "idxterms")),
        index_terms=f"transform({V.as_list(V.get(R, 'idxterms', 'mainterm'))}, {m} -> coalesce({V.code_text(m)}, ''))",
        language=V.text(R, "language", "@xml:lang", default=None),
    )
    return per.select("id", "has_index_terms", "index_terms", "language")


# Affiliations.

def affiliation_entries_expr() -> str:
    """Object entries of ``affiliation`` as (country, city, name, href)."""
    a, b = V.fresh("f"), V.fresh("f")
    objects = f"filter({V.as_list(V.get(R, 'affiliation'))}, {a} -> {V.is_object(a)})"
    return (f"transform({objects}, {b} -> named_struct("
            f"'country', {V.text(b, 'affiliation-country', default=_lit(UNKNOWN_COUNTRY))}, "
            f"'city', {V.text(b, 'affiliation-city', default=_lit(UNKNOWN_CITY))}, "
            f"'name', {V.text(b, 'affilname')}, 'href', {V.text(b, '@href')}))")


def affiliation_tree_expr(entries: str = "_entries") -> str:
    """Entries grouped by (country, city) within one record, in document order."""
    e, k, f, g, h = (V.fresh(p) for p in "ekfgh")
    keys = f"array_distinct(transform({entries}, {e} -> named_struct('country', {e}.country, 'city', {e}.city)))"
    match = f"filter({entries}, {f} -> {f}.country = {k}.country AND {f}.city = {k}.city)"
    return (f"transform({keys}, {k} -> named_struct('country', {k}.country, 'city', {k}.city, "
            f"'names', transform({match}, {g} -> {g}.name), 'hrefs', transform({match}, {h} -> {h}.href)))")


def affiliation_stats_expr(entries: str = "_entries") -> str:
    e, n, c, p = (V.fresh(x) for x in "encp")
    return (f"named_struct('num_affiliations', size({entries}), "
            f"'num_university', size(array_distinct(filter(transform({entries}, {e} -> {e}.name), "
            f"{n} -> {n} LIKE '%{UNIVERSITY}%'))), "
            f"'num_country', size(array_distinct(transform({entries}, {c} -> {c}.country))), "
            f"'num_city', size(array_distinct(transform({entries}, "
            f"{p} -> named_struct('country', {p}.country, 'city', {p}.city)))))")


def affiliation_tree(records: DataFrame) -> DataFrame:
    """One row per (record, country, city) with institution names and links.

    Grouping happens inside each record's own array, so no shuffle is needed.
    """
    per = per_record(records, _entries=affiliation_entries_expr())
    return per.select("id", F.inline(F.expr(affiliation_tree_expr()))).select("id", "country", "city", "names", "hrefs")


def affiliation_stats(records: DataFrame) -> DataFrame:
    per = per_record(records, _entries=affiliation_entries_expr())
    return per.select("id", F.expr(affiliation_stats_expr()).alias("s")).select("id", "s.*")


# Profiles over all records.

# Log2 of the author sketch width: relative standard error about 0.8%.
AUTHOR_SKETCH_LG_K = 14


def distinct_authors_by_class_year(records: DataFrame, lg_k: int = AUTHOR_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct author ids per (class, publication year).

    Mergeable HyperLogLog sketches are built map-side, and copies of a member add
    nothing to a distinct count, so no de-duplication pass is needed.
    Members that are not records have no envelope and hence no classes.
    """
    a, x = V.fresh("a"), V.fresh("u")
    auids = (f"filter(transform({all_authors()}, {a} -> {V.text(a, '@auid', default=None)}), "
             f"{x} -> {x} IS NOT NULL AND {x} != '')")
    # Outer explodes with a filter on the generated columns: an inner explode
    # lets the optimizer infer a non-empty filter below the parse and parse twice.
    per = records.select(
        F.explode_outer(F.expr(subject_classes_expr())).alias("class_code"),
        F.expr(f"try_cast({pubdate_text('year')} AS INT)").alias("year"),
        F.expr(auids).alias("_auids"),
    ).where(F.col("class_code").isNotNull())
    return (per.select("class_code", "year", F.explode_outer("_auids").alias("auid")).where(F.col("auid").isNotNull())
            .groupBy("class_code", "year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("auid", lg_k)).cast("double").alias("distinct_authors")))


def normalized_documents(records: DataFrame, keep: tuple[str, ...] = (), copies: bool = True) -> DataFrame:
    """The seven-section document of every record.

    Sections: affiliations (tree and statistics), head (authors,
    correspondence, classifications, source, author count, date), item
    info (DOI and history), tail (declared count and references), core
    data (fields, creators, links), keywords and subject areas.  With
    ``copies=False``, ``records`` holds each member once already.
    """
    g, a, gi, ai = V.fresh("g"), V.fresh("a"), V.fresh("gi"), V.fresh("ai")
    aff = V.get(g, "affiliation")
    author = (f"named_struct('group_pos', {gi}, 'author_pos', {ai}, 'seq', {V.text(a, '@seq')}, "
              f"'auid', {V.text(a, '@auid')}, 'indexed_name', {V.text(a, 'preferred-name', 'ce:indexed-name')}, "
              f"'afid', {V.text(aff, '@afid')}, 'country', {V.text(aff, 'country')}, "
              f"'organizations', {V.dollar_values(V.get(aff, 'organization'))})")
    authors = (f"flatten(transform({V.as_list(V.get(R, *HEAD, 'author-group'))}, ({g}, {gi}) -> "
               f"transform({V.as_list(V.get(g, 'author'))}, ({a}, {ai}) -> {author})))")
    k = V.fresh("k")
    correspondence = _indexed(V.as_list(V.get(R, *HEAD, "correspondence")), {
        "organizations": V.dollar_values(V.get(k, "affiliation", "organization")),
        "indexed_name": V.text(k, "person", "ce:indexed-name"),
    }, k)
    c = V.fresh("k")
    classifications = _indexed(classifications_list(), {
        "type": V.text(c, "@type", default=None), "codes": V.codes(V.get(c, "classification"))}, c)
    x = V.fresh("x")
    references = _indexed(references_list(), {
        "ref_id": V.text(x, "@id"),
        "title": V.text(x, "ref-info", "ref-title", "ref-titletext", default=_lit(NO_TITLE)),
        "pub_year": V.text(x, "ref-info", "ref-publicationyear", "@first"),
        "source_title": V.text(x, "ref-info", "ref-sourcetitle"),
        "author_names": V.texts(V.get(x, "ref-info", "ref-authors", "author"), "ce:indexed-name"),
    }, x)
    cr = V.fresh("a")
    creators = _indexed(V.as_list(V.get(R, "coredata", "dc:creator", "author")), {
        "preferred_name": V.text(cr, "preferred-name", "ce:indexed-name"), "auid": V.text(cr, "@auid")}, cr)
    ln = V.fresh("l")
    links = _indexed(V.as_list(V.get(R, "coredata", "link")), {
        "rel": V.text(ln, "@rel"), "href": V.text(ln, "@href")}, ln)
    created = (*ITEM_INFO, "history", "date-created")
    extra = () if "outcome" in keep else ("outcome",)
    staged = records.select(*MEMBER_KEY, "id", "year", *extra, *keep, R,
                            F.expr(affiliation_entries_expr()).alias("_entries"))
    doc = staged.select(
        *MEMBER_KEY, "id", "year", *extra, *keep,
        F.struct(F.expr(affiliation_tree_expr()).alias("tree"), F.expr(affiliation_stats_expr()).alias("stats"))
        .alias("affiliations"),
        F.struct(
            F.expr(authors).alias("authors"),
            F.expr(author_count_expr()).alias("author_count"),
            F.expr(correspondence).alias("correspondence"),
            F.expr(classifications).alias("classifications"),
            F.expr(V.text(R, *HEAD, "citation-title")).alias("title"),
            F.expr(V.text(R, *HEAD, "abstracts")).alias("abstract"),
            F.expr(publication_date_expr()).alias("public_date"),
            F.expr(V.text(R, *HEAD, "source", "publisher", "publishername")).alias("publisher"),
        ).alias("head"),
        F.struct(
            F.expr(doi_expr()).alias("doi"),
            F.expr(V.text(R, *ITEM_INFO, "external-source")).alias("external_source"),
            F.expr(V.text(R, *created, "@timestamp")).alias("created_timestamp"),
        ).alias("item_info"),
        F.struct(F.expr(reference_count_expr()).alias("ref_count"), F.expr(references).alias("references"))
        .alias("tail"),
        F.struct(
            F.expr(V.text(R, "coredata", "srctype")).alias("srctype"),
            F.expr(V.text(R, "coredata", "dc:title")).alias("title"),
            F.expr(V.text(R, "coredata", "prism:publicationName", default=_lit(NO_PUBLICATION_NAME)))
            .alias("publication_name"),
            F.expr(V.text(R, "coredata", "dc:publisher")).alias("publisher"),
            F.expr(creators).alias("creators"),
            F.expr(links).alias("links"),
        ).alias("coredata"),
        F.expr(keywords_expr()).alias("keywords"),
        F.expr(subject_areas_expr()).alias("subject_areas"),
    )
    if copies:
        doc = doc.dropDuplicates(MEMBER_KEY)
    return doc if "outcome" in keep else doc.where(F.col("outcome").isin(*ENVELOPED)).drop("outcome")
