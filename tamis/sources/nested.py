"""Flatten nested records from struct columns or potentially malformed JSON strings."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tamis.functions.columns import quoted
from tamis.session import using_settings
from tamis.sources.checkpoints import materialise
from tamis.sources.tables import ImportResult

# Maps each declared leaf type to a regex matching the variant types it accepts.
_JSON_TYPE_PATTERNS = {
    "boolean": "^BOOLEAN",
    "string": "^STRING",
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}

_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _iter_leaf_fields(
    schema: StructType, *parents: str
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, *parents, field.name)
        else:
            yield (*parents, field.name), field.dataType


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Replace struct columns with their leaf fields, each named after its path."""
    paths = (path for path, _ in _iter_leaf_fields(df.schema))
    return df.select(
        *(
            col(".".join(map(quoted, path))).alias(separator.join(path))
            for path in paths
        )
    )


def _parse_json_array(text: Column) -> Column:
    """Parse a JSON array, returning null unless the entire string is a single valid array.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is
    wrapped in an outer array with its own hash as a sentinel, which must be the second element.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_valid = try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    return get(
        array(try_variant_get(wrapped, "$[0]", "array<variant>")), when(is_valid, 0)
    )


def _strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to the declared type. Mismatched leaf fields are nulled, not coerced."""
    if isinstance(data_type, StructType):
        fields = []
        for field in data_type:
            field_value = try_variant_get(value, f'$["{field.name}"]', "variant")
            fields.append(_strict_cast(field_value, field.dataType).alias(field.name))
        return struct(*fields)
    type_matches = schema_of_variant(value).rlike(
        _JSON_TYPE_PATTERNS[data_type.simpleString()]
    )
    return when(type_matches, value.try_cast(data_type))


def import_json_arrays(
    df: DataFrame, key: str, body_column: str, record_schema: str
) -> ImportResult:
    """Explode JSON arrays into flat rows, with the source ``key`` and the element's ``record_no``.

    A missing or mistyped leaf field becomes null without affecting other fields. Bodies that are
    null, invalid JSON or not an array are returned as rejects.
    """
    record = _strict_cast(col("_element"), StructType.fromDDL(record_schema))
    reason = (
        when(isnull(body_column), "no_body")
        .otherwise("not_a_json_array")
        .alias("reason")
    )
    reject = when(isnull("_elements"), struct(body_column, reason))
    # Parsing is the main cost, so records and rejects are materialised together in a single pass.
    with using_settings(df.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS):
        parsed = materialise(
            df.withColumn("_elements", _parse_json_array(col(body_column)))
            .withColumn("_reject", reject)
            .select(
                key,
                "_reject",
                posexplode_outer("_elements").alias("record_no", "_element"),
            )
            .select(key, "_reject", "record_no", record.alias("_record"))
        )
    records = parsed.filter(isnotnull("record_no")).select(
        key, "record_no", "_record.*"
    )
    rejects = parsed.filter(isnotnull("_reject")).select(key, "_reject.*")
    return ImportResult(flatten(records), rejects)
