"""Parsing and normalisation of manually entered and point-of-sale text."""

from __future__ import annotations

import codecs
import re
import unicodedata
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    initcap,
    is_valid_utf8,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    startswith,
    substr,
    translate,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from tamis.functions.columns import ColumnOrName, as_column

# Capitalised words joined by one space, apostrophe or hyphen.
_WELL_FORMED_NAME_PATTERN = r"[A-Z]\p{Ll}*+(?:[ '-][A-Z]\p{Ll}*+)*+"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def extract_number(text: ColumnOrName) -> Column:
    """Extract the number from a string such as ``1 350,50 F``, or return null if unparseable."""
    numeric_text = regexp_replace(text, "[^0-9,.-]+", "")
    return replace(numeric_text, lit(","), lit(".")).try_cast("double")


def parse_decimal(
    text: ColumnOrName,
    decimal_sep: str = ".",
    group_seps: str = "",
    allow_exponent: bool = False,
) -> Column:
    """Parse the entire string as a decimal number in the given format, or return null."""
    cleaned = translate(text, group_seps, "") if group_seps else as_column(text)
    number = replace(cleaned, lit(decimal_sep), lit(".")).try_cast("double")
    exponent = "([eE][-+]?[0-9]+)?" if allow_exponent else ""
    return when(
        is_full_match(cleaned, f"-?[0-9]+({re.escape(decimal_sep)}[0-9]+)?{exponent}"),
        number,
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string of one to nine digits as an integer, or return null."""
    text = as_column(text)
    return when(is_full_match(text, "[0-9]{1,9}"), text.try_cast("int"))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace and collapse internal runs to a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters, including after a hyphen or an apostrophe.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    padded = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(padded), r" (?=\p{L})", "")


def normalise_name(text: ColumnOrName) -> Column:
    """Normalise a proper name to title case with single spaces.

    Most names are already well formed, so a single regex check skips the rewrite for them.
    """
    text = as_column(text)
    normalised = title_case(collapse_spaces(text))
    return when(is_full_match(text, _WELL_FORMED_NAME_PATTERN), text).otherwise(
        normalised
    )


def mask_digits(text: ColumnOrName) -> Column:
    """Replace every digit with 9 to show the string's format."""
    return translate(text, "012345678", "999999999")


def decode_text(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8 and strip any BOM, falling back to Latin-1 for invalid UTF-8."""
    content, bom = as_column(content), codecs.BOM_UTF8
    without_bom = substr(content, lit(len(bom) + 1))
    return (
        when(~is_valid_utf8(content.cast("string")), decode(content, "ISO-8859-1"))
        .when(startswith(content, lit(bom)), without_bom.cast("string"))
        .otherwise(content.cast("string"))
    )


def repair_encoding(text: ColumnOrName) -> Column:
    """Repair mojibake from UTF-8 decoded as Latin-1, or return null if none is detected."""
    text = as_column(text)
    latin1_text = when(is_full_match(text, r"[\x00-\xFF]*"), text)
    repaired = try_validate_utf8(encode(latin1_text, "ISO-8859-1").cast("string"))
    return when(repaired != text, repaired)


@pandas_udf(StringType())
def strip_accents(texts: pd.Series) -> pd.Series:
    """Strip accents by applying NFKD normalisation and removing combining marks."""
    decomposed = texts.astype("string").str.normalize("NFKD")
    unique_chars = set().union(*decomposed.dropna())
    combining_marks = [
        ord(char) for char in unique_chars if unicodedata.combining(char)
    ]
    return decomposed.str.translate(dict.fromkeys(combining_marks))


@pandas_udf(DoubleType())
def match_ratio(listed: pd.Series, typed: pd.Series) -> pd.Series:
    """Return the Ratcliff-Obershelp similarity of two non-null strings, from 0 to 1."""
    ratios = [
        SequenceMatcher(None, a, b, autojunk=False).ratio()
        for a, b in zip(listed, typed)
    ]
    return pd.Series(ratios, dtype="float64")
