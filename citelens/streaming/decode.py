"""Decoding feature messages into feature rows, and the rejects.

A message value is UTF-8 JSON: one feature object, or an array of them.
Each message is judged on its own, so single objects and arrays can share a
topic.  Counts may arrive as JSON numbers or digit strings, and ``Class``
as a list or a bare string.  Works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.functions import variant as V
from citelens.functions.columns import digits_int, strict_day_month_year

POSITION = ("topic", "partition", "offset")
TYPED_COLUMNS = ("id", "public_date", "source", "co_authorship", "citation_count", "ref_count", "classes")


def message_text(value: str = "value") -> Column:
    """The value as text when it is valid UTF-8, else NULL."""
    as_text = F.col(value).cast("string")
    return F.when(F.col(value).isNotNull() & F.is_valid_utf8(as_text), as_text)


def _items_expr(v: str = "_v") -> str:
    e, i, x, y = V.fresh("e"), V.fresh("i"), V.fresh("x"), V.fresh("y")
    array = f"try_variant_get({v}, '$', 'array<variant>')"
    none = f"filter(array(named_struct('pos', 0, 'o', {v})), {y} -> false)"
    return (f"CASE WHEN {V.is_object(v)} THEN array(named_struct('pos', 0, 'o', {v})) "
            f"WHEN {array} IS NOT NULL THEN filter(transform({array}, ({e}, {i}) -> named_struct('pos', {i}, 'o', {e})), "
            f"{x} -> {V.is_object(x + '.o')}) "
            f"ELSE {none} END")


def parsed(messages: DataFrame) -> DataFrame:
    """Messages with their parsed JSON value ``_v`` (NULL when not JSON)."""
    return V.with_json(messages, message_text(), "_v")


def feature_items(messages: DataFrame) -> DataFrame:
    """One row per feature object: message columns, ``pos`` and the object ``o``."""
    keep = [c for c in messages.columns if c != "value"]
    items = parsed(messages).select(*keep, F.explode(F.expr(_items_expr())).alias("_item"))
    return items.select(*keep, F.col("_item.pos").cast("int").alias("pos"), F.col("_item.o").alias("o"))


def reject_reason() -> Column:
    """Why a parsed message carries no feature, NULL when it has some."""
    n_items = F.size(F.expr(_items_expr()))
    return (F.when(F.col("value").isNull(), "null_value")
            .when(F.col("_v").isNull() & (F.octet_length("value") > V.PARSED_TEXT_BYTES), "too_large")
            .when(F.col("_v").isNull(), "invalid_json")
            .when(n_items == 0, "no_feature"))


def checked_features(messages: DataFrame) -> DataFrame:
    """Typed features with status ``ok``, and one row with its reason for every message without any.

    Stored partitioned by status, both come from a single parse.
    """
    items = parsed(messages).select(*POSITION, "timestamp", F.coalesce(reject_reason(), F.lit("ok")).alias("status"),
                                    F.explode_outer(F.expr(_items_expr())).alias("_item"))
    return items.select(*POSITION, "timestamp", "status", F.col("_item.pos").cast("int").alias("pos"), F.col("_item.o").alias("o")).select(
        *POSITION, "timestamp", "pos", *typed_columns(), "status")


def _text(key: str) -> Column:
    return F.expr(V.text("o", key, default=None))


def classes_column() -> Column:
    """``Class`` as a list: a list as given, a bare string as one code, ``[]`` as ``['']``."""
    c = V.get("o", "Class")
    arr = f"try_variant_get({c}, '$', 'array<variant>')"
    x = V.fresh("x")
    return F.expr(
        f"CASE WHEN {arr} IS NOT NULL THEN "
        f"CASE WHEN size({arr}) = 0 THEN array('') ELSE transform({arr}, {x} -> {V.text(x, default=None)}) END "
        f"WHEN {V.is_present(c)} AND NOT {V.is_object(c)} THEN array({V.text(c, default=None)}) END"
    )


def id_text() -> Column:
    """``id`` as text; a number with an exponent is written in plain digits."""
    given = V.text("o", "id", default=None)
    digits = "regexp_replace(cast(try_variant_get(o, '$.id', 'double') AS decimal(38,10)), '[.]?0+$', '')"
    return F.expr(f"CASE WHEN {given} RLIKE '^-?[0-9]+[.][0-9]+(E-?[0-9]+)?$' AND schema_of_variant({V.get('o', 'id')}) = 'DOUBLE' "
                  f"THEN coalesce({digits}, {given}) ELSE {given} END")


def typed_columns(read_date: Callable[[Column], Column] = strict_day_month_year) -> list[Column]:
    return [
        id_text().alias("id"),
        read_date(_text("publicDate")).alias("public_date"),
        F.expr("try_variant_get(o, '$.source', 'double')").alias("source"),
        digits_int(_text("coAuthorship"), trim=False).alias("co_authorship"),
        digits_int(_text("citationCount"), trim=False).alias("citation_count"),
        digits_int(_text("refCount"), trim=False).alias("ref_count"),
        classes_column().alias("classes"),
    ]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed feature rows keyed by message position and array index."""
    items = feature_items(messages)
    return items.select(*POSITION, "pos", *typed_columns())


def decoded_with_time(messages: DataFrame, read_date: Callable[[Column], Column] = strict_day_month_year) -> DataFrame:
    """Typed features with the message timestamp, for latest-version choices."""
    items = feature_items(messages)
    return items.select(*POSITION, "timestamp", "pos", *typed_columns(read_date))


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Everything up to the next number that is the value of a key, and that number.
NUMBER_OF_KEY = rf'(?s)\G([^"]*+(?:{_STRING}(?!\s*+:\s*+-?[0-9])[^"]*+)*+{_STRING}\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)'
RAW_FIELDS = ("id", "publicDate", "source", "coAuthorship", "citationCount", "refCount", "Class")


def raw_features(messages: DataFrame) -> DataFrame:
    """Feature fields kept as text exactly as the JSON values (lists as JSON).

    A parsed number has lost its spelling (``1.50`` or ``1.5``), so the fields
    are read from the text of each object, with the numbers put in quotes.
    """
    texts = parsed(messages).withColumn("_text", F.regexp_replace(message_text(), NUMBER_OF_KEY, '$1"$2"'))
    each = F.when(F.expr(V.is_object("_v")), F.array("_text")).otherwise(F.from_json("_text", "array<string>"))
    items = texts.select(*POSITION, each.alias("_each"), F.explode(F.expr(_items_expr())).alias("_item"))
    fields = F.from_json(F.get("_each", F.col("_item.pos")), ", ".join(f"{f} string" for f in RAW_FIELDS))
    return items.select(*POSITION, F.col("_item.pos").cast("int").alias("pos"), fields.alias("_f")).select(*POSITION, "pos", "_f.*")


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that carry no feature, with ``null_value``, ``invalid_json``, ``too_large`` or ``no_feature``.

    ``too_large`` is a message above the JSON parser's limit, so that valid
    data is never taken for broken.

    The reason is produced by a generator, so the filter on it stays above
    the parse instead of being pushed under it (which would parse again).
    """
    p = parsed(messages)
    judged = p.select(*POSITION, F.inline(F.array(F.struct(reject_reason().alias("reason")))))
    return judged.where(F.col("reason").isNotNull())


def latest_per_paper(features: DataFrame, columns: tuple[str, ...] = TYPED_COLUMNS[1:]) -> DataFrame:
    """One row per id: the version from the latest message.

    Ordered by timestamp, then partition, then offset (then array index).
    Aggregated with a map-side partial step, so an id replayed very often
    is reduced before the shuffle.
    """
    order = F.struct("timestamp", "partition", "offset", "pos")
    payload = F.struct(*[F.col(c) for c in columns])
    latest = features.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(payload, order).alias("_latest"))
    return latest.select("id", "_latest.*")
