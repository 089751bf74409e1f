"""Strict decoding and encoding of single-line records against a declared schema.

Spark's built-in readers tolerate stray quotes, skip blank lines and ignore text after a JSON object.
These decoders preserve every input row instead. They add the schema's fields and a ``reason``
column with the validation error, or null if the record is valid. Invalid records have all-null
fields. The decoders use only built-in expressions and also work on streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tidewatch.functions.text import parse_integer

REASON_COL = "reason"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def valid(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col(REASON_COL).isNull()).drop(REASON_COL)


def select_invalid_rows(decoded_df: DataFrame, *columns: str) -> DataFrame:
    """Return the invalid rows to quarantine, with ``columns`` and the rejection reason."""
    return decoded_df.filter(F.col(REASON_COL).isNotNull()).select(*columns, REASON_COL)


def decode_plain(
    rows: DataFrame, column: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Parse unquoted log lines. Extra fields are ignored, and only string fields may be empty."""
    rows = rows.withColumn(
        "_fields", F.split(column, re.escape(separator), len(schema) + 1)
    )
    fields = [F.get("_fields", index) for index in range(len(schema))]
    return _typed(rows, schema, fields, F.when(fields[-1].isNull(), "too few fields"))


def decode_csv(
    rows: DataFrame, column: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Parse RFC 4180 records with exactly the schema's fields. Empty fields become null."""
    text = F.col(column)
    tokens = F.when(
        text.contains('"'), _parse_quoted_fields(text, len(schema), separator)
    ).when(
        ~text.contains("\n") & ~text.contains("\r"),
        F.split(text, re.escape(separator), len(schema) + 1),
    )
    fields = [
        F.nullif(F.get("_fields", index), F.lit("")) for index in range(len(schema))
    ]
    field_count_matches = F.array_size("_fields").eqNullSafe(len(schema))
    format_error = F.when(~field_count_matches, f"not {len(schema)} well-formed fields")
    return _typed(rows.withColumn("_fields", tokens), schema, fields, format_error)


def decode_json(rows: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse one JSON object per row. Missing fields become null and unknown fields are ignored."""
    # Wrap the payload in an envelope that ends with its checksum. The parser reaches the checksum
    # only if the payload is complete JSON with no trailing content.
    payload = F.col(column)
    checksum = F.xxhash64(column)
    text = F.concat(
        F.lit('{"body":['), payload, F.lit('],"seal":'), checksum, F.lit("}")
    )
    envelope_schema = (
        StructType()
        .add("body", ArrayType(schema))
        .add("seal", "long")
        .add("corrupt", "string")
    )
    parsed = F.col("_fields")
    body = F.get(parsed["body"], 0)
    is_valid_envelope = parsed["seal"].eqNullSafe(checksum) & F.array_size(
        parsed["body"]
    ).eqNullSafe(1)
    reason = F.when(payload.isNull() | (payload == ""), "empty payload").when(
        ~is_valid_envelope | body.isNull() | parsed["corrupt"].isNotNull(),
        "not one JSON object of the declared types",
    )
    rows = rows.withColumn(
        "_fields",
        F.explode(F.array(F.from_json(text, envelope_schema, _STRICT_JSON_OPTIONS))),
    )
    output_cols = {
        name: F.when(F.col(REASON_COL).isNull(), body[name]) for name in schema.names
    }
    return rows.withColumn(REASON_COL, reason).withColumns(output_cols).drop("_fields")


def encode_csv(columns: Sequence[str], separator: str = ",") -> Column:
    """Encode columns as a delimited record with minimal quoting. Nulls become empty fields."""

    def encode_field(name: str) -> Column:
        text = F.col(name).cast("string")
        needs_quoting = text.rlike(f'\\A\\z|["\\r\\n]|{re.escape(separator)}')
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(needs_quoting, quoted).otherwise(F.coalesce(text, F.lit("")))

    return F.concat_ws(separator, *map(encode_field, columns))


def encode_json(columns: Sequence[str]) -> Column:
    """Encode columns as a compact JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _parse_quoted_fields(text: Column, num_fields: int, separator: str) -> Column:
    """Split a record into exactly ``num_fields`` unquoted fields, or return null if malformed."""
    escaped_separator = re.escape(separator)
    field_pattern = f'(?:"([^"]*+(?:""[^"]*+)*+)"|([^"\\r\\n{escaped_separator}]*+))'
    record_pattern = (
        "\\A" + escaped_separator.join([field_pattern] * num_fields) + "\\z"
    )
    values = [
        F.replace(
            F.regexp_replace(text, record_pattern, f"${2 * index + 1}${2 * index + 2}"),
            F.lit('""'),
            F.lit('"'),
        )
        for index in range(num_fields)
    ]
    return F.when(text.rlike(record_pattern), F.array(*values))


def _cast_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, IntegralType):
        return parse_integer(text, field.dataType)
    return text.try_cast(field.dataType)


def _typed(
    rows: DataFrame,
    schema: StructType,
    raw_cols: Sequence[Column],
    format_error: Column,
) -> DataFrame:
    # The generator blocks predicate pushdown, so each record is parsed only once.
    typed_cols = [
        _cast_field(text, field).alias(field.name)
        for text, field in zip(raw_cols, schema)
    ]
    rows = rows.select("*", F.inline(F.array(F.struct(*typed_cols))))
    cast_errors = [
        F.when(
            text.isNotNull() & F.col(field.name).isNull(),
            f"{field.name} is no {field.dataType.simpleString()}",
        )
        for text, field in zip(raw_cols, schema)
    ]
    output_cols = {
        name: F.when(F.col(REASON_COL).isNull(), F.col(name)) for name in schema.names
    }
    reason = F.coalesce(format_error, *cast_errors)
    return rows.withColumn(REASON_COL, reason).withColumns(output_cols).drop("_fields")
