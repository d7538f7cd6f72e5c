"""Typed reads of JSON values held in Spark variants.

Archive lines are parsed once with ``try_parse_json``; every field is then
read with ``try_variant_get``, which navigates the binary variant without
re-parsing text and never fails a task on a badly typed value.  The readers
here tighten Spark's casts where they are looser than the typed tables allow:

* integers accept only JSON integers or strings of digits (``true``, ``1.5``
  and ``" 12"`` give NULL);
* instants accept only ISO-8601 strings with a time part;
* JSON ``null`` is SQL NULL everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Closes the list that a line is parsed in.
_END = "~end~"


#: Where the line itself stands in what it was parsed as.
LINE = "$[0]"


def parse_line(text: Column) -> Column:
    """One line parsed as the first item of a list, whose fields are read by paths below ``LINE``.

    The parser stops after the first value it finds.  Inside a list the line
    must be followed by the closing item and nothing else, so trailing text or
    a second value shows: ``one_value`` is then false.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def one_value(parsed: Column) -> Column:
    """Whether a parsed line was exactly one JSON value.

    The items are counted: to look for a third one that is nearly always
    missing takes several times as long as to read a value that is there.
    """
    items = F.size(F.try_variant_get(parsed, F.lit("$"), "array<array<boolean>>"))
    return F.coalesce((items == 2) & (F.try_variant_get(parsed, F.lit("$[1]"), "string") == _END), F.lit(False))


def _lit_path(path: str) -> Column:
    return F.lit(path)


def _json_at(v: Column, path: str) -> Column:
    """JSON text of the value at ``path``."""
    return F.to_json(v if path == "$" else F.try_variant_get(v, _lit_path(path), "variant"))


def json_value(v: Column, path: str) -> Column:
    """The JSON value at ``path`` as a variant, NULL when absent or JSON null."""
    x = F.try_variant_get(v, _lit_path(path), "variant")
    return F.when(~F.is_variant_null(x), x)


def json_object(v: Column) -> Column:
    """``v`` itself when it is a JSON object, else NULL."""
    return F.when(F.to_json(v).startswith("{"), v)


def json_string(v: Column, path: str) -> Column:
    """Decoded text at ``path``; numbers and nested values as their JSON text."""
    return F.try_variant_get(v, _lit_path(path), "string")


def json_integer(v: Column, path: str = "$", sql_type: str = "bigint") -> Column:
    """A JSON integer, or a string of digits, within the range of ``sql_type``."""
    digits = F.regexp_extract(_json_at(v, path), r'^(?=-?[0-9]+$|"[0-9]+"$)"?(-?[0-9]+)', 1)
    return digits.try_cast(sql_type)


def json_instant(v: Column, path: str = "$") -> Column:
    """An ISO-8601 date-time string read as a UTC instant (offsets applied)."""
    raw = _json_at(v, path)
    ok = raw.rlike(r'^"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
    return F.when(ok, F.try_variant_get(v, _lit_path(path), "timestamp"))


def json_boolean(v: Column, path: str) -> Column:
    return F.try_variant_get(v, _lit_path(path), "boolean")


def json_field(v: Column, path: str, sql_type: str) -> Column:
    """Dispatch on the target type of a registry field."""
    if sql_type in ("bigint", "int"):
        return json_integer(v, path, sql_type)
    if sql_type == "timestamp":
        return json_instant(v, path)
    if sql_type == "boolean":
        return json_boolean(v, path)
    return json_string(v, path)
