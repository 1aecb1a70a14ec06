"""Strict parsing of JSON responses from external services."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# Accept only standard JSON, and lift the parser's size limits.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1))

# The streaming parser reformats decimals inside values it returns as text. To preserve them, encode them as strings
# prefixed with a Unicode noncharacter. The pattern captures the text before the next decimal, then the decimal itself.
_DECIMAL_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)'
_NUMBER_MARKER = "\ufffe"


def parse_json_object(text: str, schema: str) -> Column:
    """Parse text into a struct with the given schema, or null unless it is exactly one complete JSON object.

    A field of the wrong type becomes null without affecting other fields, and duplicate keys keep the last value.
    Spark's parsers stop after the first value, so the text is wrapped in an array with a sentinel to detect truncated
    input and trailing content.

    The variant parser is faster, but it rejects very large documents and duplicate keys. Rejected input falls back to
    the streaming parser, which skips fields outside the schema. Each requested field is still converted through a
    variant, so both parsers produce the same result.
    """
    envelope = f"""concat('[', {text}, ',{{"end of text":true}}]')"""
    envelope_type = ArrayType(
        StructType.fromDDL(f"struct<{schema}, `end of text`: boolean>")
    )
    fast_path_sql = f"try_variant_get(try_parse_json({envelope}), '$', 'array<struct<{schema}, `end of text`: boolean>>')"
    unwrap_sql = "if(size(v) = 2 AND v[1].`end of text`, v[0], NULL)"
    marked_envelope = f"""regexp_replace({envelope}, r'{_DECIMAL_PATTERN}', '$1"{_NUMBER_MARKER}$2"')"""
    return F.expr(
        f"transform(array(coalesce({fast_path_sql}, {_parse_elementwise_sql(marked_envelope, envelope_type)})), v -> {unwrap_sql})[0]"
    )


def _parse_elementwise_sql(text: str, data_type: DataType) -> str:
    """Return SQL that parses text as `data_type`, parsing array elements individually to isolate failures."""
    return f"transform(array({_from_json_sql(text, _lenient_schema(data_type))}), v -> {_typed_field_sql(text, (), data_type)})[0]"


def _from_json_sql(text: str, schema: str) -> str:
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items()
    )
    return f"from_json({text}, '{schema}', map({options}))"


def _strip_number_markers_sql(text: str) -> str:
    return f"""regexp_replace({text}, '"{_NUMBER_MARKER}([-+.0-9eE]++)"', '$1')"""


def _is_struct_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )


def _lenient_schema(data_type: DataType) -> str:
    """Return a DDL schema that reads leaf fields and structs within arrays as strings, which accept any JSON value."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'`{field.name}`: {_lenient_schema(field.dataType)}' for field in data_type)}>"
    return "array<string>" if _is_struct_array(data_type) else "string"


def _typed_field_sql(
    text: str, path_parts: tuple[str, ...], data_type: DataType
) -> str:
    """Return SQL for the typed field at `path_parts`. Expects `v` to hold the text parsed with `_lenient_schema`."""
    path = "".join(f".`{name}`" for name in path_parts)
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{_typed_field_sql(text, (*path_parts, field.name), field.dataType)} AS `{field.name}`"
            for field in data_type
        )
        return f"if(v{path} IS NULL, NULL, struct({fields}))"
    if _is_struct_array(data_type):
        return f"transform(v{path}, e -> if(startswith(e, '{{'), {_parse_elementwise_sql('e', data_type.elementType)}, NULL))"
    single_field_schema = (
        "".join(f"struct<`{name}`: " for name in path_parts)
        + "variant"
        + " >" * len(path_parts)
    )
    cast_sql = f"try_variant_get({_from_json_sql(_strip_number_markers_sql(text), single_field_schema)}{path}, '$', '{data_type.simpleString()}')"
    # String fields fall back to the raw text if the value cannot be represented as a variant.
    cast_sql = (
        f"coalesce({cast_sql}, {_strip_number_markers_sql(f'v{path}')})"
        if data_type == StringType()
        else cast_sql
    )
    return f"if(v{path} IS NULL, NULL, {cast_sql})"


def number_sql(variant: str) -> str:
    """Return SQL that casts a JSON number to double. Other values, including numeric strings, become null."""
    # JSON numbers are parsed as BIGINT, DECIMAL(p, s) or DOUBLE.
    is_numeric = f"substring_index(schema_of_variant({variant}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    return f"if({is_numeric}, try_cast({variant} AS DOUBLE), NULL)"
