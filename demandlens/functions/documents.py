"""JSON parsing and serialization."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from demandlens.functions.binding import let

_END_MARKER = f"end_{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

ISO_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_strict_json(
    text: Column, data_type: str, convert: Callable[[Column], Column] | None = None
) -> Column:
    """Parse JSON into a struct or array. Values that do not match the schema are null, and invalid JSON returns null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped in an
    array and accepted only if the second element is a random end marker that the input cannot predict.

    The streaming parser, which skips unneeded keys, handles nearly all rows. It cannot distinguish a type mismatch
    from malformed JSON, so rows it flags as corrupt are also parsed as a variant, which is cast to `data_type` or
    passed to `convert`. For string and string array fields, the variant is used only to check the type. Their values
    always come from the streaming parser, since a variant would reformat numbers and reorder keys.
    """
    schema = DataType.fromDDL(data_type)
    if isinstance(schema, StructType):
        string_fields = [
            field.name
            for field in schema
            if field.dataType in (StringType(), ArrayType(StringType()))
        ]
        marker, element_type = f'{{"{_END_MARKER}":"{_END_MARKER}"}}', StructType(
            [*schema, StructField(_END_MARKER, StringType())]
        )
    else:
        string_fields, marker, element_type = [], f'["{_END_MARKER}"]', schema
    envelope = concat(lit('{"parts":['), text, lit(f",{marker}]}}"))

    def extract_from_variant(parsed: Column, streamed: Column) -> Column:
        def restore_string_fields(typed: Column) -> Column:
            result = typed
            for name in string_fields:
                result = result.withField(
                    f"`{name}`", when(typed[name].isNotNull(), streamed[name])
                )
            return result

        document = variant_field(parsed, "parts[0]")
        typed = let(document, convert) if convert else document.try_cast(schema)
        return when(
            to_json(variant_field(parsed, "parts[1]")) == marker,
            let(typed, restore_string_fields),
        )

    def extract_from_struct(parsed: Column) -> Column:
        document, trailer = get(parsed["parts"], 0), get(parsed["parts"], 1)
        if isinstance(schema, StructType):
            document, parsed_marker = (
                document.dropFields(_END_MARKER),
                trailer[_END_MARKER],
            )
        else:
            parsed_marker = get(trailer, 0).try_cast("string")
        fallback = let(
            try_parse_json(envelope),
            lambda variant: extract_from_variant(variant, document),
        )
        return when(parsed["misfit"].isNotNull(), fallback).when(
            parsed_marker == _END_MARKER, document
        )

    envelope_type = StructType(
        [
            StructField("parts", ArrayType(element_type)),
            StructField("misfit", StringType()),
        ]
    )
    return let(
        from_json(envelope, envelope_type, _STRICT_JSON_OPTIONS), extract_from_struct
    )


def to_json_object(*fields: str | Column) -> Column:
    """Serialize columns to a JSON object, keeping nulls and formatting timestamps as ISO 8601 in UTC."""
    return to_json(struct(*fields), ISO_JSON_OPTIONS)


def variant_text(value: Column | str) -> Column:
    """Serialize a variant to JSON. A null array element, which Spark reads as SQL null, becomes 'null'."""
    return coalesce(to_json(value), lit("null"))


def variant_field(value: Column, key: str) -> Column:
    """Return the variant at `key`: SQL null if the key is missing, or a variant null if it holds JSON null."""
    return try_variant_get(value, f"$.{key}", "variant")


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Only objects can be cast to a struct."""
    return try_variant_get(value, "$", "struct<_: boolean>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return let(
        schema_of_variant(value),
        lambda schema: when(schema == "STRING", "string")
        .when(schema.isNull() | (schema == "VOID"), "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("number"),
    )
