"""Strict JSON parsing, and accessors for values whose type varies from row to row.

Documents are stored as text and parsed into variants at query time. A path is a sequence of field
names and array indices. A path that does not match the value returns null, never an error.

Variants do not preserve source formatting: field names are sorted and ``1.50`` becomes ``1.5``.
When that would affect a result, or when nesting is too deep for the parser, a slower fallback
*encodes* the affected values as marker-delimited strings containing their source text.
``text_at``, ``to_json_text`` and ``type_of`` handle encoded values transparently.
"""

import uuid
from functools import cache, reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from masthead.functions.arrays import let, prefix_scan

# Spark type for casting a JSON object to a map from field name to value.
VARIANT_MAP_TYPE = "map<string, variant>"

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
}
_UNLIMITED_JSON_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}

_WRONG_CHARSET_MESSAGE = (
    "JSON needs JVMs that default to UTF-8: start them with -Dfile.encoding=UTF-8"
)
_UNREADABLE_JSON_MESSAGE = "valid JSON cannot be read; it exceeds 128 MB or has a name of over 50,000 characters"

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[\[\]{{}},:]|[^\s"\[\]{{}},:]++'
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,37}+)(?![\d.eE])"
_OTHER_NUMBER_PATTERN = rf"(?=[-\d])(?!{_PLAIN_INTEGER_PATTERN})"
_PLAIN_SCALAR_PATTERN = (
    rf"(?:{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN}|true|false|null)"
)
_LOSSY_VALUE_PATTERN = rf"(?!\s*+(?:{_PLAIN_SCALAR_PATTERN}|\[(?:\s*+{_PLAIN_SCALAR_PATTERN}\s*+,?)*+\s*+\]))"

# Patterns for ``parse`` that preserve the source text of the whole document or of any number in it.
WHOLE_VALUE_PATTERNS = (rf"\A{_LOSSY_VALUE_PATTERN}",)
ANY_NUMBER_PATTERNS = (rf"[:,\[]\s*+{_OTHER_NUMBER_PATTERN}",)

# These markers are generated per process, so they do not collide with stored text.
_SEAL, _QUOTE, _BACKSLASH = (f"<{uuid.uuid4().hex[:16]}>" for _ in range(3))

# One object level counts as this many array levels, so a single depth threshold covers both.
_MAX_OBJECT_DEPTH = 100


def build_field_patterns(*field_names: str) -> tuple[str, ...]:
    """Build ``parse`` patterns that preserve the source text of the given fields' values.

    Field names must be ASCII. Each pattern starts with a literal for fast matching. The last one
    matches names containing Unicode-escaped letters.
    """
    return (
        *(rf'"{name}"\s*+:{_LOSSY_VALUE_PATTERN}' for name in field_names),
        r"\\u00[4-7]",
    )


def parse(
    text: Column | str, preserve_patterns: tuple[str, ...] = (), object_levels: int = 2
) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one standard JSON value.

    Valid JSON never returns null, regardless of size or depth. The query fails if the document
    exceeds the limits of a variant.

    Args:
        text: The JSON column or its name.
        preserve_patterns: Patterns from this module for values that will be converted back to text.
        object_levels: Number of nested objects a path traverses. Deeper ones may be encoded.
    """
    if isinstance(text, str):
        return _parse_named_column(text, preserve_patterns, object_levels)
    fast_path = _parse_variant(text)
    if preserve_patterns:
        fast_path = F.when(~reduce(or_, map(text.rlike, preserve_patterns)), fast_path)
    fallback = F.coalesce(
        _parse_variant(_encode_unsafe_values(text, object_levels)),
        F.raise_error(_UNREADABLE_JSON_MESSAGE),
    )
    return F.coalesce(fast_path, F.when(_is_valid_json(text), fallback))


@cache
def _parse_named_column(
    column_name: str, preserve_patterns: tuple[str, ...], object_levels: int
) -> Column:
    """Cache the parse expression: it takes hundreds of JVM calls, and few columns hold JSON."""
    return parse(F.col(column_name), preserve_patterns, object_levels)


def _parse_variant(text: Column) -> Column:
    """Parse JSON into a variant, rejecting trailing content.

    Spark's parser ignores anything after the first value, so parse ``[<text>, "<sentinel>"]``.
    The sentinel is the text's hash, which the text cannot contain. Spark decodes variant strings
    with the JVM's default charset, so an accented suffix detects a charset that would corrupt them.
    """
    digest = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('é"]'))

    def unwrap(pair: Column) -> Column:
        sentinel = value_at(F.get(pair, 1), as_type="string")
        value = F.when(sentinel.endswith("é"), pair[0]).otherwise(
            F.raise_error(_WRONG_CHARSET_MESSAGE)
        )
        return F.when(sentinel.startswith(digest), value)

    return let(F.from_json(wrapped, "array<variant>", _STRICT_JSON_OPTIONS), unwrap)


def _is_valid_json(text: Column) -> Column:
    """Validate JSON by having the parser skip it, without recursion or materializing values.

    Only a single JSON value is valid both as a field value and as the contents of an array.
    """
    stripped_json = F.regexp_replace(text, rf'\G([^"]*+){_STRING_PATTERN}', '$1""')
    probe = F.format_string('{"": %1$s, "": [%1$s], "reached": true}', stripped_json)
    return (
        F.isnotnull(text)
        & F.from_json(probe, "reached boolean", _UNLIMITED_JSON_OPTIONS)["reached"]
    )


def _encode_unsafe_values(text: Column, object_levels: int) -> Column:
    """Encode deeply nested containers and lossy numbers in valid JSON as marker-delimited text."""
    depth_limit = _MAX_OBJECT_DEPTH * (object_levels + 1)
    depth_deltas = F.expr(
        f"map('{{', {_MAX_OBJECT_DEPTH}, '}}', -{_MAX_OBJECT_DEPTH}, '[', 1, ']', -1)"
    )
    start_marker = F.lit(f'"{_SEAL}')
    end_marker = F.lit(f'{_SEAL}"')

    def encode_token(
        token: Column, was_too_deep: Column, is_too_deep: Column
    ) -> Column:
        minimally_escaped = F.when(
            token.contains("\\"), F.to_json(F.try_parse_json(token))
        )
        escaped = F.coalesce(minimally_escaped, token)
        encoded = _apply_replacements(escaped, {"\\": _BACKSLASH, '"': _QUOTE})
        return (
            F.when(was_too_deep & is_too_deep, encoded)
            .when(is_too_deep, F.concat(start_marker, token))
            .when(was_too_deep, F.concat(token, end_marker))
            .when(
                token.rlike(rf"\A{_OTHER_NUMBER_PATTERN}"),
                F.concat(start_marker, token, end_marker),
            )
            .otherwise(token)
        )

    def encode_tokens(tokens: Column) -> Column:
        return let(
            prefix_scan(
                F.transform(
                    tokens, lambda token: F.coalesce(depth_deltas[token], F.lit(0))
                ),
                add,
            ),
            lambda depths: F.transform(
                tokens,
                lambda token, i: encode_token(
                    token, depths[i] >= depth_limit, depths[i + 1] >= depth_limit
                ),
            ),
        )

    return F.array_join(
        let(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), encode_tokens), ""
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def unsealed(text: Column) -> Column:
    """Decode marker-delimited values in text cast directly from a variant, e.g. by ``value_at``."""
    marker_replacements = dict.fromkeys([f'"{_SEAL}', f'{_SEAL}"', _SEAL], "")
    return _apply_replacements(
        text, {**marker_replacements, _QUOTE: '"', _BACKSLASH: "\\"}
    )


def to_json_text(value: Column) -> Column:
    """Serialize a value as single-line JSON."""
    return unsealed(F.to_json(value))


def value_at(value: Column, *path: str | int, as_type: str = "variant") -> Column:
    """Return the value at ``path``, as a variant or cast to a Spark type.

    Struct fields match by name. Extra fields are ignored; missing or incompatible ones are null.
    """
    json_path = "".join(f"[{segment!r}]" for segment in path)
    return F.try_variant_get(value, f"${json_path}", as_type)


def text_at(value: Column, *path: str | int) -> Column:
    """Return the text at ``path``: a decoded string, null for JSON null, or otherwise JSON text."""
    return unsealed(value_at(value, *path, as_type="string"))


def elements_at(value: Column, *path: str | int, as_type: str = "variant") -> Column:
    """Return the array elements at ``path``, or null if the value is not an array."""
    return value_at(value, *path, as_type=f"array<{as_type}>")


def is_object(value: Column, *path: str | int) -> Column:
    """Check whether the value at ``path`` is an object. Never returns null."""
    return F.isnotnull(value_at(value, *path, as_type="struct<>"))


def is_array(value: Column, *path: str | int) -> Column:
    """Check whether the value at ``path`` is an array. Never returns null."""
    return F.isnotnull(elements_at(value, *path, as_type="struct<>"))


def type_of(value: Column) -> Column:
    """Return the JSON type (object, array, string, number, boolean, null), or null if missing."""
    variant_type = F.schema_of_variant(value)
    text = value_at(value, as_type="string")
    return (
        F.when(is_object(value) | text.startswith(f"{_SEAL}{{"), "object")
        .when(is_array(value) | text.startswith(f"{_SEAL}["), "array")
        .when((variant_type == "STRING") & ~text.startswith(_SEAL), "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(F.isnotnull(value), "number")
    )
