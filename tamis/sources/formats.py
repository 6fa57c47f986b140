"""File formats, with read and write options that round-trip any string losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark reads an unquoted empty field as nullValue and then converts that value to null. With the
# default nullValue (the empty string), quoted empty fields would become null as well.
_NULL_SENTINEL = "\x01null\x01"

# Use RFC 4180 quoting and require the header to match the schema.
_BASE_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"'}
RAW_CSV_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "enforceSchema": "false",
    "nullValue": _NULL_SENTINEL,
    "mode": "FAILFAST",
    # Match the output of Python tools; Spark's own "NaN" and "Infinity" are still parsed.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

_WRITE_OPTIONS = {
    "csv": {
        **_BASE_CSV_OPTIONS,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {**RAW_CSV_OPTIONS, "lineSep": "\n", "multiLine": "true"},
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

FILE_FORMATS = tuple(_WRITE_OPTIONS)


def export(frame: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write a DataFrame in one of ``FILE_FORMATS``, overwriting ``path``, and read it back."""
    frame.write.save(path, file_format, "overwrite", **_WRITE_OPTIONS[file_format])
    reader = frame.sparkSession.read
    return reader.load(path, file_format, frame.schema, **_READ_OPTIONS[file_format])
