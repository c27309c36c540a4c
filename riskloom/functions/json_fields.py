"""Strict parsing of top-level JSON object fields.

Valid input is exactly one well-formed JSON object. Unquoted ``NaN``, ``Infinity`` and
``-Infinity`` are accepted as numbers. Keys are case-sensitive, and duplicate keys take the last
value. Plain ``from_json`` is more permissive: it ignores trailing content, parses the string
``"NaN"`` as a number, and keeps an earlier value when a duplicate key has the wrong type.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    octet_length,
    schema_of_variant,
    size,
    substring,
    to_json,
    when,
)

from riskloom.functions.execution import let
from riskloom.functions.vectors import quote_identifier, build_vector

_SENTINEL_KEY = "_end_of_text"
_CORRUPT_RECORD_COLUMN = "_unread_text"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches the extra spellings of infinity that the parser accepts, outside string literals.
_NONSTANDARD_INFINITY_PATTERN = (
    r'(?s)\A(?:"(?:[^"\\]++|\\.)*+"|(?!INF|\+I)[^"])*+(?:INF|\+I)'
)


def _build_fields_ddl(keys: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{quote_identifier(key)}: {data_type}" for key in keys)


def _build_sentinel_suffix(text: Column) -> Column:
    """Build a sentinel field and closing brace. Hashing the input avoids accidental matches."""
    return concat(lit(f'"{_SENTINEL_KEY}":'), F.hash(text), lit("}"))


def _has_valid_sentinel(fields: Column, text: Column) -> Column:
    return fields[_SENTINEL_KEY] == F.hash(text)


def parse_json_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON object into a struct with one variant per key; return null for other input.

    A missing key yields SQL null, and an explicit JSON null yields a variant null.
    """
    # Parse as [text, sentinel]. The sentinel is the second item only if nothing trails the object.
    json_array = concat(
        lit("["), text, lit(",{"), _build_sentinel_suffix(text), lit("]")
    )
    schema = (
        f"array<struct<{_build_fields_ddl(keys, 'variant')}, {_SENTINEL_KEY}: int>>"
    )
    has_nonstandard_inf = (text.contains("INF") | text.contains("+I")) & text.rlike(
        _NONSTANDARD_INFINITY_PATTERN
    )
    return let(
        from_json(json_array, schema, _JSON_OPTIONS),
        lambda items: when(
            (size(items) == 2)
            & _has_valid_sentinel(get(items, 1), text)
            & ~has_nonstandard_inf,
            get(items, 0),
        ),
    )


def field_values(struct_col: str, keys: Sequence[str]) -> Column:
    """Convert ``parse_json_fields`` or ``parse_numeric_fields`` output to an array in ``keys`` order."""
    return build_vector(
        f"{quote_identifier(struct_col)}.{quote_identifier(key)}" for key in keys
    )


def as_number(field: Column) -> Column:
    """Return a variant's value if it is a JSON number, otherwise null."""
    return when(
        ~schema_of_variant(field).isin("STRING", "BOOLEAN"), field.try_cast("double")
    )


def as_string(field: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.cast("string"))


def has_value(field: Column) -> Column:
    """Check that a field from ``parse_json_fields`` is present and not null."""
    return field.isNotNull() & ~is_variant_null(field)


def parse_numeric_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse into a struct with one double per key, at a third of the cost of ``parse_json_fields``.

    The result is valid only where ``is_numeric_json`` is true. A sentinel field is inserted before
    the last byte, and is parsed only if that byte closes the object.
    """
    json_prefix = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    schema = f"struct<{_build_fields_ddl(keys, 'double')}, {_SENTINEL_KEY}: int, {_CORRUPT_RECORD_COLUMN}: string>"
    json_with_sentinel = concat(json_prefix, lit(","), _build_sentinel_suffix(text))
    return from_json(
        json_with_sentinel, schema, {**_JSON_OPTIONS, "allowNonNumericNumbers": "false"}
    )


def is_numeric_json(text: Column, fields: Column) -> Column:
    """Check that ``parse_numeric_fields`` read an object with only decimals or nulls at its keys."""
    is_valid = (
        text.endswith("}")
        & _has_valid_sentinel(fields, text)
        & fields[_CORRUPT_RECORD_COLUMN].isNull()
    )
    return is_valid.eqNullSafe(True)


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object written by this library into a map of variants."""
    return from_json(text, "map<string, variant>")


def to_json_string(text: Column) -> Column:
    """Encode text as a quoted, escaped JSON string."""
    return btrim(to_json(array(text)), lit("[]"))
