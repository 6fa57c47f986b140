"""Ingestion of locale-specific CSV: decimal commas, thousands separators and missing-value codes.

Fields are read as strings and parsed with column expressions, so parse failures can be counted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    transform,
    trim,
    try_element_at,
    when,
)

from tamis.functions.columns import alias_columns, total
from tamis.functions.dates import parse_date
from tamis.functions.numeric import nullify_codes
from tamis.functions.text import decode_text, parse_count, parse_decimal
from tamis.operators.duplicates import keep_top_n_per_key
from tamis.operators.lookup import join_lookup, summarise
from tamis.sources.tables import ImportResult

# 'string', 'int', 'double' or 'date', or a parser function that returns null for invalid input.
FieldType = str | Callable[[Column], Column]


@dataclass(frozen=True)
class Dialect:
    """Formatting conventions of a delimited file.

    ``missing`` codes are read as null in every column, and ``missing_in`` adds per-column codes.
    If ``padded`` is true, leading and trailing spaces are trimmed from fields.
    """

    separator: str = ","
    decimal_mark: str = "."
    grouping_marks: str = ""
    date_layouts: Sequence[str] = ("y-m-d",)
    missing: Sequence[str] = ("",)
    missing_in: Mapping[str, Sequence[str]] = field(default_factory=dict)
    padded: bool = True
    exponents: bool = False

    def text(self, name: str, raw: Column) -> Column:
        """Trim a field if ``padded`` is true, and replace missing-value codes with null."""
        missing_codes = [*self.missing, *self.missing_in.get(name, ())]
        return nullify_codes(trim(raw) if self.padded else raw, missing_codes)

    def split(self, line: Column) -> Column:
        """Split a line into fields, unquoting any quoted fields."""
        separator = re.escape(self.separator)
        pattern = lit(f'("(?:[^"]++|"")*+"|[^{separator}]*+){separator}')
        fields = regexp_extract_all(concat(line, lit(self.separator)), pattern)

        def unquote(raw: Column) -> Column:
            unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
            return when(raw.like('"%"'), unquoted).otherwise(raw)

        quote_aware_split = when(line.contains('"'), transform(fields, unquote))
        return quote_aware_split.otherwise(F.split(line, separator))

    def parse(self, text: Column, data_type: FieldType) -> Column:
        """Parse a field as ``data_type``, returning null for invalid values."""
        if callable(data_type):
            return data_type(text)
        match data_type:
            case "string":
                return text
            case "int":
                return parse_count(text)
            case "double":
                return parse_decimal(
                    text, self.decimal_mark, self.grouping_marks, self.exponents
                )
            case "date":
                return parse_date(text, self.date_layouts)
        raise ValueError(f"cannot read a field as {data_type}")


def _parse_fields(
    frame: DataFrame,
    passthrough_cols: Sequence[str],
    fields: Sequence[Column],
    columns: Mapping[str, FieldType],
    dialect: Dialect,
) -> DataFrame:
    """Return the passthrough columns, the parsed fields and ``n_unparsed``.

    ``n_unparsed`` counts the non-missing fields in each row that failed to parse.
    """
    text_cols = {
        f"_text_{name}": dialect.text(name, raw) for name, raw in zip(columns, fields)
    }
    parsed_cols = {
        name: dialect.parse(col(text), columns[name])
        for name, text in zip(columns, text_cols)
    }
    parse_failures = [
        (isnotnull(text) & isnull(name)).cast("int")
        for name, text in zip(columns, text_cols)
    ]
    return (
        frame.select(*passthrough_cols, *alias_columns(text_cols))
        .withColumns(parsed_cols)
        .select(*passthrough_cols, *columns, total(parse_failures).alias("n_unparsed"))
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, FieldType],
    dialect: Dialect,
    encoding: str = "UTF-8",
    title_lines: int = 0,
) -> ImportResult:
    """Read ``columns`` (name to type) from CSV files, skipping ``title_lines`` before the header.

    Files are split on line boundaries, so they can be any size, but multiline fields are not
    supported. Column positions are resolved from each file's header. Non-blank lines whose field
    count differs from the header's are quarantined, as are those from files missing a column.
    """
    raw = col("value")
    text = (
        make_valid_utf8(raw)
        if encoding == "UTF-8"
        else decode(raw.cast("binary"), encoding)
    )
    # Within a file split, IDs increase in line order and are stable across scans.
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") == 0).alias("_opens_file"),
        monotonically_increasing_id().alias("_id"),
        text.alias("line"),
    )
    leading_lines = keep_top_n_per_key(
        lines.filter("_opens_file"), ["file"], ["_id"], title_lines + 1
    )
    header = transform(dialect.split(max_by("line", "_id")), lambda name: trim(name))
    positions = array(*(array_position(header, name).cast("int") for name in columns))
    layouts = summarise(
        leading_lines,
        ["file"],
        _last=F.max("_id"),
        _width=size(header),
        _places=positions,
    )

    line, fields = col("line"), col("_fields")
    is_data = ~col("_opens_file") | (col("_id") > col("_last"))
    data_lines = join_lookup(lines, layouts, ["file"]).filter(
        is_data & line.rlike(r"\S")
    )
    reason = when(array_contains("_places", 0), "missing_column")
    reason = reason.when(size(fields) != col("_width"), "field_count")
    # Wrap the split in explode() so Spark evaluates it once instead of once per reference.
    split_lines = data_lines.withColumn("_fields", explode(array(dialect.split(line))))
    raw_fields = [
        try_element_at(fields, col("_places")[i]) for i in range(len(columns))
    ]
    parsed = _parse_fields(
        split_lines.filter(reason.isNull()), [], raw_fields, columns, dialect
    )
    rejects = split_lines.select("file", line, reason.alias("reason")).dropna(
        subset="reason"
    )
    return ImportResult(parsed, rejects)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and binary ``content`` of each file in a folder, for ``import_files``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _extract_data_lines(
    files: DataFrame, key_col: str, content_col: str, header: str
) -> DataFrame:
    """Return the numbered lines after each file's header, or one null line if it has no header."""
    lines, line = col("_lines"), col("line")
    with_header_no = files.select(
        key_col, F.split(decode_text(content_col), r"\r?\n").alias("_lines")
    ).withColumn("_header_no", array_position(lines, header).cast("int"))
    first_line_no = col("_header_no") + 1
    data_lines = when(first_line_no > 1, F.slice(lines, first_line_no, size(lines)))
    numbered_lines = posexplode(coalesce(data_lines, array(lit(None)))).alias(
        "_offset", "line"
    )
    return (
        with_header_no.select(key_col, "_header_no", numbered_lines)
        .filter(~line.eqNullSafe(header))
        .select(
            key_col,
            when(first_line_no > 1, first_line_no + col("_offset")).alias("line_no"),
            line,
        )
    )


def import_files(
    files: DataFrame,
    key_col: str,
    content_col: str,
    columns: Mapping[str, str],
    dialect: Dialect,
) -> ImportResult:
    """Import manually created, unquoted files with varying encodings, title lines and line endings.

    Each file is one binary value, since Spark's CSV reader requires a uniform layout and does not
    expose line numbers. Lines after the header matching ``columns`` become rows, with the file's
    ``key_col`` and their ``line_no``. Files without that header, and non-blank lines with the
    wrong field count, are quarantined.
    """
    # Small files can hold many lines, so the scan may yield too few partitions to use every core.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, key_col)
    line, fields = col("line"), col("_fields")
    lines = _extract_data_lines(
        files, key_col, content_col, dialect.separator.join(columns)
    ).withColumn("_fields", F.split(line, re.escape(dialect.separator)))
    is_well_formed = array_size(fields) == len(columns)
    raw_fields = [fields[i] for i in range(len(columns))]
    parsed = _parse_fields(
        lines.filter(is_well_formed), [key_col, "line_no"], raw_fields, columns, dialect
    )

    is_malformed = ~is_well_formed & line.rlike(r"\S")
    reason = when(line.isNull(), "no_header").when(is_malformed, "field_count")
    rejects = lines.select(key_col, "line_no", line, reason.alias("reason")).dropna(
        subset="reason"
    )
    return ImportResult(parsed, rejects)
