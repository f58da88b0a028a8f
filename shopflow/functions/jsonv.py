"""JSON access on top of Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json``; fields are then read by path.
A JSON ``null`` and an absent key are told apart from SQL NULL only where a
rule needs it (``present``).  All helpers are built-in expressions, so they stay
inside whole-stage code generation where Spark allows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = uuid.uuid4().hex  # new for every process
VALUE = "$[0]"  # where ``enclosed`` has the value of a text
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def enclosed(body: Column | str) -> Column:
    """Parse JSON text into a VARIANT array that begins with its value; NULL for null, empty or malformed text.

    ``try_parse_json`` alone ignores what follows the first value.  Wrapped in an array before a mark that no
    sender can know, a text is one JSON value exactly if the array has that value and the mark.  Fields are read
    below ``VALUE``: taking the value out of the array would copy it whole.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit(f',"{_END}"]')))
    alone = F.transform(F.array(wrapped), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == F.lit(_END)) & F.try_variant_get(v, "$[2]", "variant").isNull(), v))
    return F.element_at(alone, 1)


def parse(body: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL for null, empty or malformed text."""
    return F.try_variant_get(enclosed(body), VALUE, "variant")


#: Stands before a number kept as text; a Unicode noncharacter, so no client's text holds it.
WRITTEN = "\uffff"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SHORT_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[\s,\]}])"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING}|{_SHORT_INTEGER})*+)({_NUMBER})'


def keep_numbers(body: Column | str) -> Column:
    """JSON text in which decimals and very long integers are marked strings, so parsing keeps their digits.

    ``as_written`` turns them back into numbers in any text made from the parsed value.
    """
    return F.regexp_replace(F.col(body) if isinstance(body, str) else body, _NEXT_NUMBER, f'$1"{WRITTEN}$2"')


def as_written(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{WRITTEN}([-+.0-9eE]+)"?', "$1")


def with_parsed(df, body: Column | str, name: str):
    """Add the parsed ``body`` as column ``name``, parsed exactly once per row.

    Filters on fields of the parsed value would otherwise be pushed below the
    projection that parses, and the text would be parsed again for the filter.
    The single-element ``explode`` is a boundary predicates are not pushed through.
    """
    return with_value(df, parse(body), name)


def with_value(df, value: Column, name: str):
    """Add ``value`` as column ``name``, computed once per row however often it is used."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def get(v: Column | str, path: str) -> Column:
    """The sub-value at ``path`` as VARIANT (SQL NULL when the path is absent)."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as text: strings as they are, other values as JSON text.

    A JSON ``null`` and an absent key both give NULL.
    """
    return F.try_variant_get(v, path, "string")


def kind(v: Column | str) -> Column:
    """The JSON type name of a VARIANT value (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(v)


def type_name(v: Column) -> Column:
    """The JSON type of a value: array, boolean, null, number, object or string; numbers kept as text are numbers."""
    name = kind(v)
    return (
        F.when(F.is_variant_null(v), "null").when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
        .when(name == F.lit("BOOLEAN"), "boolean").when((name == F.lit("STRING")) & ~text(v).startswith(WRITTEN), "string")
        .otherwise("number")
    )


def present(v: Column | str) -> Column:
    """True when the value exists and is not JSON ``null``."""
    v = F.col(v) if isinstance(v, str) else v
    return v.isNotNull() & ~F.is_variant_null(v)


def is_string(v: Column | str) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column | str) -> Column:
    return F.coalesce(kind(v).isin(*INTEGER_TYPES), F.lit(False))


def is_object(v: Column | str) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def as_map(v: Column | str, path: str = "$") -> Column:
    """The object at ``path`` as ``MAP<STRING, VARIANT>``; NULL when it is not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def as_array(v: Column | str, path: str = "$") -> Column:
    """The array at ``path`` as ``ARRAY<VARIANT>``; NULL when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def drop_nulls(m: Column) -> Column:
    """Remove entries whose value is JSON ``null`` from a ``MAP<STRING, VARIANT>``."""
    return F.map_filter(m, lambda k, x: ~F.is_variant_null(x))


def compact_json(m: Column) -> Column:
    """Compact JSON text of a map of variants, with null-valued fields left out and numbers as written."""
    return as_written(F.to_json(drop_nulls(m)))
