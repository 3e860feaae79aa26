"""SQL expression builders over VARIANT values of parsed JSON.

Bibliographic records are shape-shifting JSON: a repeatable field may be
one object, a list of objects, a bare string or missing, and JSON ``null``
is not SQL NULL.  These helpers return Spark SQL expression text built
only from built-in variant functions (``try_variant_get``,
``is_variant_null``) and higher-order array functions, so extraction runs
in the JVM on the executors without a Python worker.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ids = itertools.count()


def fresh(prefix: str = "x") -> str:
    """A lambda variable name not used elsewhere in the expression."""
    return f"{prefix}{next(_ids)}"


def path(*keys: str | int) -> str:
    """JSON path such as ``$["item"]["bibrecord"]`` (keys may hold ``-``, ``@``, ``:``)."""
    parts = [f"[{k}]" if isinstance(k, int) else f'["{k}"]' for k in keys]
    return "$" + "".join(parts)


def get(v: str, *keys: str | int) -> str:
    """Child value as VARIANT, SQL NULL when missing."""
    if not keys:
        return v
    return f"try_variant_get({v}, '{path(*keys)}', 'variant')"


def text(v: str, *keys: str | int, default: str | None = "''") -> str:
    """Child value as text; ``default`` (SQL) when missing or JSON null."""
    expr = f"try_variant_get({v}, '{path(*keys)}', 'string')"
    return expr if default is None else f"coalesce({expr}, {default})"


def is_object(v: str) -> str:
    """True when the value is a JSON object."""
    return f"(try_variant_get({v}, '$', 'map<string,variant>') IS NOT NULL)"


def is_present(v: str) -> str:
    """True when the value exists and is not JSON null."""
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def as_list(v: str) -> str:
    """A list for an object-or-list field: missing or null gives ``[]``.

    A JSON array is returned as is; any other value becomes a one-element
    list, so a single object equals a list holding it.
    """
    empty = f"filter(array({v}), {fresh()} -> false)"
    return (
        f"(CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN {empty} "
        f"ELSE coalesce(try_variant_get({v}, '$', 'array<variant>'), array({v})) END)"
    )


def code_text(v: str) -> str:
    """A code written as a bare string or as an object ``{"$": code}``."""
    return f"(CASE WHEN {is_object(v)} THEN {text(v, '$', default=None)} ELSE {text(v, default=None)} END)"


def codes(v: str) -> str:
    """Codes of a value that is a code, or a list of codes, in order."""
    e = fresh("c")
    return f"filter(transform({as_list(v)}, {e} -> {code_text(e)}), {e}n -> {e}n IS NOT NULL)"


def texts(v: str, *keys: str, default: str | None = "''") -> str:
    """Text at ``keys`` of every element of an object-or-list field."""
    e = fresh("t")
    return f"transform({as_list(v)}, {e} -> {text(e, *keys, default=default)})"


def dollar_values(v: str) -> str:
    """The ``$`` text of every element of an object-or-list field."""
    return texts(v, "$")


# The parser gives NULL for values above 128 MiB, and a value can take three times the room of its text.
PARSED_TEXT_BYTES = 40 << 20


def with_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: ``text`` as a variant, or NULL unless it is exactly one JSON value.

    The parser ignores what follows the first value, so the text is read as
    the first of two items; only if the second one, a hash of the text, is
    found behind it, was all of it read.  An object may repeat a key; the last value
    counts.  For that, the session's ``spark.sql.variant.allowDuplicateKeys``
    is switched on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = df.withColumn("_json", text).withColumn("_end", F.xxhash64("_json").cast("string")).withColumn(
        "_listed", F.try_parse_json(F.concat(F.lit("["), F.col("_json"), F.lit(',"'), F.col("_end"), F.lit('"]'))))
    return listed.withColumn(name, F.expr(
        "CASE WHEN try_variant_get(_listed, '$[1]', 'string') = _end THEN try_variant_get(_listed, '$[0]', 'variant') END"
    )).drop("_json", "_end", "_listed")
