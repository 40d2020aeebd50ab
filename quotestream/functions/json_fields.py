"""Strict extraction of text fields from JSON documents held in string columns.

The message logs carry JSON objects whose values must come out as text exactly as the
wire holds them: a JSON string gives its unescaped content, a JSON number its literal
text, and JSON null, a missing key, an object, an array or a boolean give null.
Anything that is not one well-formed document of the expected shape yields null for
every field.

Spark's ``from_json`` does the parsing. Three details make it strict and exact:

* The document is parsed as the first of two array elements. The second holds a hash of the
  document, which the document cannot contain itself. Only if exactly these two come back is
  it one whole document; trailing text, extra brackets and truncated documents all fail.
* Bare numbers are put in quotes before parsing, so their text stays as written.
* ``from_json`` renders a non-string token as its JSON text when the target field is a
  string. A value that looks like an object, an array or a boolean is therefore checked
  once more through a VARIANT parse of the document; this second parse only runs for
  such rare values because it sits behind a CASE.

:func:`json_object` gives the parsed struct and :func:`scalar_field` the guarded text of
one field. Callers that filter on the fields should parse in a step of its own (see
``decode_messages``): Spark may push a filter below the projection that parses, and a
filter condition re-evaluates the parse for every field it mentions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options: double-quoted strings only, no NaN/Infinity literals, no raw control characters.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def _struct_ddl(keys: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"`{k}`: string" for k in keys) + ">"


def _looks_structured(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[") | value.isin("true", "false")


def _is_string_token(element, key: str) -> Column:
    """True when ``key`` of the VARIANT ``element`` holds a JSON string (or cannot be checked)."""
    kind = F.schema_of_variant(F.try_variant_get(element, f"$.{key}", "variant"))
    return kind.isNull() | (kind == F.lit("STRING"))


# A bare JSON number, and in group 1 all that is before it since the last one, strings included.
_BARE_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*[,}\]]))"
)


def _single(text: Column, kind: str, seal: tuple[str, str], sealed: Callable[[Column], Column]) -> Column:
    """``text`` parsed as ``kind`` when it is one whole JSON document, else null.

    ``seal`` is the text around the hash in the element that follows the document, and
    ``sealed`` reads the hash back from it.
    """
    digest = F.hex(F.xxhash64(text))
    quoted = F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')
    both = F.concat(F.lit("["), quoted, F.lit("," + seal[0] + '"'), digest, F.lit('"' + seal[1] + "]"))

    def checked(parsed: Column) -> Column:
        return F.when((F.size(parsed) == 2) & (sealed(F.get(parsed, F.lit(1))) == digest), F.get(parsed, F.lit(0)))

    # The check uses the parsed text three times; as an array element it is parsed only once.
    return F.get(F.transform(F.array(F.from_json(both, f"array<{kind}>", STRICT_JSON)), checked), F.lit(0))


def json_object(text: Column, keys: Iterable[str]) -> Column:
    """``struct<keys>`` of the fields' JSON text when ``text`` is one strict JSON object, else null.

    Values are not yet guarded: use :func:`scalar_field` on each field.
    """
    keys = list(keys)
    return _single(text, _struct_ddl(keys), (f'{{"{keys[0]}":', "}"), lambda last: last.getField(keys[0]))


def scalar_field(parsed: Column, text: Column, key: str) -> Column:
    """Field ``key`` of a :func:`json_object` struct, null unless its token was a string or a number."""
    value = parsed.getField(key)
    # The second parse stands in a branch of its own. In the condition, Spark would take it for an
    # expression that all fields share and need, and run it for every message.
    return F.when(_looks_structured(value), F.when(_is_string_token(F.try_parse_json(text), key), value)).otherwise(value)


def json_object_fields(text: Column, keys: Iterable[str]) -> dict[str, Column]:
    """Text of each of ``keys`` when ``text`` is one strict JSON object, else nulls."""
    keys = list(keys)
    parsed = json_object(text, keys)
    return {key: scalar_field(parsed, text, key) for key in keys}


def json_array(text: Column, keys: Iterable[str]) -> Column:
    """``array<struct<keys>>`` when ``text`` is one strict JSON array of objects, else null.

    Values are not yet guarded: use :func:`guarded_elements`.
    """
    keys = list(keys)
    seal = (f'[{{"{keys[0]}":', "}]")
    parsed = _single(text, f"array<{_struct_ddl(keys)}>", seal, lambda last: F.get(last, F.lit(0)).getField(keys[0]))
    # An element that is not an object makes the whole array null, like any other malformed document.
    return F.when(~F.exists(parsed, lambda e: e.isNull()), parsed)


def guarded_elements(parsed: Column, text: Column, keys: Iterable[str]) -> Column:
    """The elements of a :func:`json_array` with non-scalar values nulled (see :func:`scalar_field`)."""
    keys = list(keys)
    elements = F.try_parse_json(text).cast("array<variant>")

    def guard(element: Column, index: Column) -> Column:
        out = []
        for key in keys:
            value = element.getField(key)
            out.append(
                F.when(
                    _looks_structured(value) & ~_is_string_token(F.get(elements, index), key),
                    F.lit(None).cast("string"),
                )
                .otherwise(value)
                .alias(key)
            )
        return F.struct(*out)

    return F.transform(parsed, guard)


def json_array_fields(text: Column, keys: Iterable[str]) -> Column:
    """``array<struct<keys>>`` of guarded text when ``text`` is one strict JSON array of objects, else null."""
    keys = list(keys)
    return guarded_elements(json_array(text, keys), text, keys)


def json_string_content(text: Column) -> Column:
    """Unescaped content of ``text`` when it is exactly one JSON string literal, else null."""
    content = _single(text, "string", ("", ""), lambda last: last)
    return F.when(text.rlike(r'^[ \t\r\n]*"'), content)
