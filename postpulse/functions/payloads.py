"""Column expressions that read raw feed payloads.

A payload is UTF-8 text that normally holds one JSON document. It is parsed
once into Spark's VARIANT type, which keeps the JSON type of every value, so
the jobs can tell a JSON integer from a quoted number, or a string from an
object, without inferring a schema and without any Python per row.

All functions here take and return ``Column`` objects, so they work the same
on batch and streaming DataFrames and stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# VARIANT type names that hold a JSON integer, as schema_of_variant spells them.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# JSON white space allowed around a document: space, tab, LF, CR.
_LEADING_OBJECT = r"^[ \t\n\r]*\{"

DECIMAL_DIGITS = r"^[0-9]+\z"


def payload_text(value: Column) -> Column:
    """The payload bytes decoded as UTF-8 text; null stays null, empty stays empty."""
    return value.cast("string")


def is_single_document(text: Column) -> Column:
    """True when the text is exactly one complete JSON document.

    Wrapping the text in brackets turns it into an array that must have exactly
    one element, which rejects trailing content such as ``{"a":1} x``, blank
    text and cut-off documents. Null text gives null.
    """
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


#: Top-level fields that jobs read.
FIELDS = ["created_at", "id", "id_str", "text", "favorite_count", "retweet_count", "user", "delete", "limit"]
_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}


def parse_document(text: Column) -> Column:
    """VARIANT of the text when it is exactly one JSON document, else null.

    The text is parsed as a member of an object: there a closing bracket too
    many is an error, which the array of :func:`is_single_document` would take as its own end.
    """
    wrapped = F.concat(F.lit('{"d":'), text, F.lit("}"))
    parsed = F.variant_get(F.try_parse_json(wrapped), "$.d", "variant")
    return F.when(is_single_document(text), F.coalesce(parsed, with_repeated_keys(text, wrapped)))


def with_repeated_keys(text: Column, wrapped: Column) -> Column:
    """VARIANT with the top-level :data:`FIELDS` of a document in which an object repeats a key; the last value counts.

    VARIANT itself refuses such documents. ``wrapped`` is the text as a member of
    an object; the result is null if that is no JSON.
    """
    valid = F.json_object_keys(wrapped).isNotNull() & F.from_json(wrapped, "broken string", _STRICT)["broken"].isNull()
    found = F.from_json(text, ", ".join(f"`{name}` variant" for name in FIELDS), _STRICT)
    entries = F.filter(F.array(*[F.struct(F.lit(name), found[name].alias("value")) for name in FIELDS]), lambda x: x["value"].isNotNull())
    return F.when(valid, F.to_variant_object(F.map_from_entries(entries)))


def is_object(text: Column, doc: Column) -> Column:
    """True when the parsed document is a JSON object (checked on the text, cheaply)."""
    return doc.isNotNull() & F.regexp_like(text, F.lit(_LEADING_OBJECT))


def field(doc: Column, name: str) -> Column:
    """A top-level field as VARIANT; SQL null when the key is missing."""
    return F.variant_get(doc, f"$.{name}", "variant")


def has_key(doc: Column, name: str) -> Column:
    """True when the document is an object with the top-level key, whatever its value."""
    return field(doc, name).isNotNull()


def json_type(doc: Column, name: str) -> Column:
    """The JSON type of a top-level field (``BIGINT``, ``STRING``, ``VOID`` ...), null if missing."""
    return F.schema_of_variant(field(doc, name))


def is_integer_type(kind: Column) -> Column:
    return kind.isin(INTEGER_TYPES)


def is_number_type(kind: Column) -> Column:
    return is_integer_type(kind) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def integer_field(doc: Column, name: str) -> Column:
    """A JSON integer as a 64-bit value, never through floating point; null otherwise."""
    return F.when(is_integer_type(json_type(doc, name)), F.try_variant_get(doc, f"$.{name}", "bigint"))


def string_field(doc: Column, name: str) -> Column:
    """A JSON string; null for any other type."""
    return F.when(json_type(doc, name) == "STRING", F.variant_get(doc, f"$.{name}", "string"))


def text_field(doc: Column, name: str, payload: Column) -> Column:
    """A JSON string, or a JSON number as the payload writes it (``7.50`` gives ``'7.50'``); null otherwise."""
    kind, value = json_type(doc, name), F.variant_get(doc, f"$.{name}", "string")
    return F.when(kind == "STRING", value).when(is_number_type(kind), number_literal(payload, name, value))


def number_literal(payload: Column, name: str, value: Column) -> Column:
    """The characters of a number in the payload.

    VARIANT keeps a number's value only. Of all numbers under the name, also in
    nested objects, the last with that value is taken.
    """
    written = F.regexp_extract_all(payload, F.lit(rf'"{name}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)'), 1)
    equal = F.filter(written, lambda x: x.try_cast("double") == value.try_cast("double"))
    return F.coalesce(F.try_element_at(equal, F.lit(-1)), value)


def counter_field(doc: Column, name: str) -> Column:
    """A counter that fits a signed 32-bit integer.

    Accepted forms are a JSON integer and a string of decimal digits; a missing,
    null or too large value gives null.
    """
    kind = json_type(doc, name)
    as_string = F.variant_get(doc, f"$.{name}", "string")
    return (
        F.when(is_integer_type(kind), F.try_variant_get(doc, f"$.{name}", "int"))
        .when((kind == "STRING") & F.regexp_like(as_string, F.lit(DECIMAL_DIGITS)), as_string.try_cast("int"))
    )


# Post times are written like 'Tue Sep 01 00:01:04 +0000 2026'; the weekday is skipped.
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def post_time(created_at: Column) -> Column:
    """The post's creation time as a timestamp; null when missing or not in the feed's format."""
    return F.try_to_timestamp(F.substring(created_at, 5, 2**31 - 1), F.lit(POST_TIME_FORMAT))
