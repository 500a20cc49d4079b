"""CSV and JSON parsing expressions that behave the same regardless of line length or nesting depth."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.logic import first_matching_label

# CSV values that are parsed as null.
NULL_TOKENS = ("", "NULL", "null", "N/A", "NA")

# A field is either quoted or unquoted. Anything between a closing quote and the next comma is ignored.
_WHITESPACE = r"[\x00-\x20]*+"
_CSV_FIELD = (
    rf'\G{_WHITESPACE}("(?:[^"]++|"")*+"|(?:{_WHITESPACE}[^,\x00-\x20]++)*+)[^,]*+,'
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PREFIX = rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT}")*+)'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"

# Random sentinel that is very unlikely to occur in the input.
_MARKER = f"m{uuid4().hex[:15]}"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields of a CSV line, stripping surrounding whitespace and double quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.endswith('"') & (field != '"'), unescaped
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit("," * num_fields)), F.lit(_CSV_FIELD)
    )
    values = F.transform(F.slice(fields, 1, num_fields), unquote)
    return F.transform(values, lambda text: F.when(~text.isin(*NULL_TOKENS), text))


def _is_json_object(line: Column) -> Column:
    return line.rlike(r"\A\s*\{")


def extract_json_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Extract top-level fields as an array of strings. Non-objects yield an array of nulls; invalid JSON yields null.

    Spark's parser would round numbers, so they are converted to marker-prefixed strings before parsing. It would also
    ignore anything after the first value, so the line is wrapped in an array whose second element must be a sentinel.
    """
    marked = F.regexp_replace(line, _NUMBER_PREFIX + _NUMBER, f'$1"{_MARKER}$2"')
    # Only a single JSON value is valid both as the contents of an array and as a field value.
    wrapped = F.concat(F.lit('{"":['), marked, F.lit('],"":'), marked, F.lit("}"))
    as_object = F.when(_is_json_object(line), marked).otherwise(wrapped)
    fields_ddl = ", ".join(f"{name}: string" for name in [*field_names, _MARKER])
    envelope = F.concat(F.lit('{"pair":['), as_object, F.lit(f',{{"{_MARKER}":""}}]}}'))
    parsed = F.from_json(
        envelope, f"pair array<struct<{fields_ddl}>>, corrupt string", _JSON_OPTIONS
    )

    def to_value_array(record: Column) -> Column:
        is_valid = (
            record["corrupt"].isNull() & F.get(record["pair"], 1)[_MARKER].isNotNull()
        )
        return F.when(
            is_valid,
            F.array(*(record["pair"][0][name] for name in field_names)).cast(
                "array<string>"
            ),
        )

    def strip_markers(text: Column) -> Column:
        nested = F.when(
            text.contains(_MARKER), F.regexp_replace(text, f'"{_MARKER}([^"]*)"', "$1")
        ).otherwise(text)
        return F.when(
            text.startswith(_MARKER), F.substr(text, F.lit(len(_MARKER) + 1))
        ).otherwise(nested)

    return F.transform(_evaluate_once(parsed, to_value_array), strip_markers)


def is_valid_json(line: Column) -> Column:
    return extract_json_fields(line, []).isNotNull()


def json_kind(payload: Column) -> Column:
    """Classify a JSON value as ``object``, ``array`` or ``scalar``."""
    return first_matching_label(
        {"object": _is_json_object(payload), "array": payload.rlike(r"\A\s*\[")},
        "scalar",
    )


def extract_json_keys(payload: Column) -> Column:
    """Return the top-level keys of a JSON object, or null if the payload is not an object."""

    def accumulate_keys(acc: Column, token: Column) -> Column:
        depth, keys = acc["depth"], acc["names"]
        depth_delta = F.when(token == "{", 1).when(token == "}", -1).otherwise(0)
        updated_keys = F.when(
            (depth == 1) & token.startswith('"'), F.array_append(keys, token)
        ).otherwise(keys)
        return F.struct(
            (depth + depth_delta).alias("depth"), updated_keys.alias("names")
        )

    token_pattern = rf'("{_STRING_CONTENT}"(?=\s*+:)|[{{}}])|"{_STRING_CONTENT}"'
    initial = F.struct(
        F.lit(0).alias("depth"), F.array().cast("array<string>").alias("names")
    )
    quoted_keys = F.aggregate(
        F.regexp_extract_all(payload, F.lit(token_pattern)), initial, accumulate_keys
    )["names"]
    keys_json = F.concat(F.lit("["), F.array_join(quoted_keys, ","), F.lit("]"))
    return F.when(_is_json_object(payload), F.from_json(keys_json, "array<string>"))


def extract_json_string(payload: Column, *path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null.

    The parser coerces every value to text, so strings (including keys) are first prefixed with ``s``, which no
    other JSON type can start with.
    """
    schema = "string"
    for name in reversed(path):
        schema = f"struct<s{name}: {schema}>"
    value = F.from_json(
        F.regexp_replace(payload, f'"({_STRING_CONTENT})"', '"s$1"'),
        schema,
        _JSON_OPTIONS,
    )
    for name in path:
        value = value[f"s{name}"]
    return _evaluate_once(
        value, lambda text: F.when(text.startswith("s"), F.substr(text, F.lit(2)))
    )
