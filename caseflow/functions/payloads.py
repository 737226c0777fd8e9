"""Strict parsing of the feed's JSON payloads. Invalid values return null and never raise an error.

Spark's parser ignores trailing content, reformats numbers and strips quotes from strings. To prevent this, each
payload is parsed as the first element of an array whose second element is a sentinel, and tokens that must be
preserved are temporarily wrapped in it. The sentinel is the payload's own SHA-256, so it cannot occur in the payload.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.schema import DOUBLE, build_schema

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CASE_NUMBER = r"\A\d{1,18}\z"
_DECIMAL = r"\A-?\d+(\.\d+)?\z"
_WITH_EXPONENT = r"\A-?\d+(\.\d+)?[eE][-+]?\d+\z"

# Both search patterns resume at the end of the previous match and skip over complete string literals.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*+:)'
_NEXT_STRING_VALUE = rf'\G((?:{_STRING}\s*+:|[^"]++)*+)({_STRING})'


def object_fields(text: Column) -> Column:
    """Parse exactly one JSON object into a map of top-level keys to string values; null for any other input.

    Strings are decoded, and numbers keep their original formatting.
    """
    return _read(text, "map<string,string>", '{"%s":null}', _map_values, as_json=False)


def object_values(text: Column) -> Column:
    """Parse an object like ``object_fields``, but return each value as single-line JSON."""
    return _read(text, "map<string,string>", '{"%s":null}', _map_values, as_json=True)


def array_items(text: Column) -> Column:
    """Parse exactly one JSON array, returning each element as single-line JSON; null for any other input."""
    return _read(text, "array<string>", '["%s"]', F.transform, as_json=True)


def to_json_object(values: Column) -> Column:
    """Serialize a map in ``object_values`` format as a JSON object, keeping the last value of duplicate keys."""

    def serialize_members(map_col: Column) -> Column:
        def deduplicate_entries(keys: Column) -> Column:
            return F.filter(
                F.map_entries(map_col),
                lambda entry, i: F.array_position(keys, entry.key) == F.size(keys) - i,
            )

        entries = _bind_once(F.reverse(F.map_keys(map_col)), deduplicate_entries)
        return F.transform(
            entries,
            lambda entry: F.concat(
                _quote_json_string(entry.key), F.lit(":"), entry.value
            ),
        )

    return F.concat(
        F.lit("{"), F.array_join(_bind_once(values, serialize_members), ","), F.lit("}")
    )


def json_type(value: Column) -> Column:
    """Return the type name of a JSON value, which must have no surrounding whitespace."""
    first_char = F.substring(value, 1, 1)
    type_names = {
        '"': "string",
        "[": "array",
        "{": "object",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return F.coalesce(
        *(F.when(first_char == prefix, name) for prefix, name in type_names.items()),
        F.lit("number"),
    )


def parse_case_number(text: Column) -> Column:
    """Parse a case number of 1 to 18 digits; null for any other input."""
    return F.when(text.rlike(_CASE_NUMBER), text.try_cast("bigint"))


def parse_number_field(json_text: Column, fields: Column, key: str) -> Column:
    """Parse the field ``key`` as a double, accepting a JSON number or a string containing a plain decimal.

    ``fields`` does not record whether a value was quoted. This only matters for the rare values with an
    exponent, for which ``json_text`` is parsed again.
    """
    text = fields[key]
    unquoted_number = F.from_json(
        json_text, build_schema(**{key: DOUBLE}), _STRICT_JSON
    )[key]
    return F.when(text.rlike(_DECIMAL), text.try_cast("double")).when(
        text.rlike(_WITH_EXPONENT), unquoted_number
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _map_values(members: Column, change: Callable[[Column], Column]) -> Column:
    return F.transform_values(members, lambda _, value: change(value))


def _quote_json_string(text: Column) -> Column:
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)\[(.*)\]", 1)


def _read(
    text: Column,
    schema: str,
    trailer: str,
    transform_values: Callable[..., Column],
    as_json: bool,
) -> Column:
    def parse_with_sentinel(sentinel: Column) -> Column:
        def insert_sentinel(template: str) -> Column:
            return F.replace(F.lit(template), F.lit("%s"), sentinel)

        def restore_value(value: Column) -> Column:
            unwrapped = value
            for wrapper in ('["%s",', ',"%s"]', '"%s', '%s"', "%s"):
                unwrapped = F.replace(unwrapped, insert_sentinel(wrapper))
            return (
                F.coalesce(unwrapped, F.lit("null"))
                if as_json
                else F.when(value.contains(sentinel), unwrapped).otherwise(value)
            )

        def extract_payload(items: Column) -> Column:
            is_single_value = (F.size(items) == 2) & (
                F.to_json(F.get(items, 1)) == insert_sentinel(trailer)
            )
            return F.when(
                is_single_value, transform_values(F.get(items, 0), restore_value)
            )

        escaped = (
            F.regexp_replace(
                text, _NEXT_STRING_VALUE, insert_sentinel('$1["%s",$2,"%s"]')
            )
            if as_json
            else text
        )
        escaped = F.regexp_replace(escaped, _NEXT_NUMBER, insert_sentinel('$1"%s$2%s"'))
        wrapped = F.concat(F.lit("["), escaped, insert_sentinel(f",{trailer}]"))
        return _bind_once(
            F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON), extract_payload
        )

    return _bind_once(F.sha2(text, 256), parse_with_sentinel)
