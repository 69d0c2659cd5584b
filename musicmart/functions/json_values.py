"""Parse JSON whose fields may be missing or have the wrong type.

Fields are declared as ``variant``. This preserves the distinction between ``"7"`` and ``7``, and a type mismatch in one
field does not affect the rest of the document.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from musicmart.functions.values import blank_to_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
# A variant is limited to 128 MiB and is less than 4x the size of its JSON text, so input up to this size always fits.
_MAX_SAFE_BYTES = 32 << 20
_FIRST_ARRAY_KEY_PATTERN = (
    r'^[ \t\r\n]*+\{[ \t\r\n]*+("(?:[^"\\]++|\\.)*+")(?=\s*+:\s*+\[)'
)


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text`` as a struct or map of the given schema; null unless it is exactly one well-formed JSON object.

    Spark ignores trailing content after the first value, so the text is wrapped in an envelope whose last field is
    only reached if nothing follows the object. A well-formed document with a value that exceeds Spark's size limit
    fails the job instead of being treated as a corrupt record.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}')),
        f"values array<{schema}>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS | _UNLIMITED_LENGTH_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed["values"]
        is_parsed = F.isnull(parsed["corrupt"])
        is_too_large = (
            ~is_parsed
            & (F.octet_length(text) > _MAX_SAFE_BYTES)
            & F.isnotnull(F.json_object_keys(text))
        )
        return F.when(
            is_parsed & parsed["closed"] & (F.size(values) == 1), F.get(values, 0)
        ).when(
            is_too_large,
            F.raise_error(
                F.concat(
                    F.lit("This JSON document is too large: "), F.left(text, F.lit(200))
                )
            ),
        )

    return F.get(F.transform(F.array(envelope), unwrap_envelope), 0)


def label_first_array(text: Column, key_field: str, array_field: str) -> Column:
    """Rewrite ``{"KEY": [...], ...}`` as ``{key_field: "KEY", array_field: [...], ...}``; other text is unchanged.

    This allows a fixed schema to describe an object whose first key is dynamic.
    """
    return F.regexp_replace(
        text, _FIRST_ARRAY_KEY_PATTERN, f'{{"{key_field}":$1,"{array_field}"'
    )


def get_field(value: Column, key: str) -> Column:
    """Return a field of a JSON object, or null if ``value`` is not an object."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def as_struct(value: Column, schema: str) -> Column:
    """Cast a JSON object to a struct of the given schema; null if ``value`` is not an object."""
    return F.try_variant_get(value, "$", schema)


def as_array(value: Column, element_schema: str = "variant") -> Column:
    """Cast a JSON array to a Spark array, with null for mismatched elements; null if ``value`` is not an array."""
    return F.try_variant_get(value, "$", f"array<{element_schema}>")


def string_value(value: Column) -> Column:
    """Return the value if it is a non-empty JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING",
        blank_to_null(F.try_variant_get(value, "$", "string")),
    )


def as_string(value: Column) -> Column:
    """Cast any JSON value to a string, so quoted and unquoted numbers are equivalent; null for null and ``""``.

    ``10.0`` keeps its fractional part, which Spark would drop, so it is not parsed as an integer downstream.
    """
    is_decimal = F.startswith(F.schema_of_variant(value), F.lit("DECIMAL"))
    return F.when(
        is_decimal, F.try_variant_get(value, "$", "double").cast("string")
    ).otherwise(blank_to_null(F.try_variant_get(value, "$", "string")))
