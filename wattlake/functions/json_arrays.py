"""Strict parsing of JSON arrays and their elements."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    json_array_length,
    lit,
    size,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(text: Column | str, element_type: str) -> Column:
    """Parse a string as exactly one JSON array of the given element type, or return null.

    ``from_json`` treats a single object as a one-element array and ignores content after the first
    value. Wrapping the input in an outer array makes both cases parse errors, unless the input
    closes that array itself. To detect this, append a sentinel element and check the array length.
    """
    wrapped = concat(lit("["), text, lit("]"))
    parsed = from_json(wrapped, f"array<array<{element_type}>>", _STRICT_JSON_OPTIONS)
    is_fully_parsed = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    # Bind the result to a lambda argument so repeated references parse the JSON only once.
    unwrapped = transform(
        array(parsed), lambda values: when(size(values) == 1, values[0])
    )[0]
    return when(is_fully_parsed, unwrapped)


def json_array_size(text: Column | str) -> Column:
    """Return the length of a JSON array of any element type, or null for any other input."""
    return array_size(parse_json_array(text, "string")).cast("long")


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. A plain cast also accepts "1" and true."""
    return to_json(value).try_cast("double")
