"""String expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from quireflow.functions.numbers import floor_divide

ALPHANUMERIC = string.digits + string.ascii_letters


def full_name(first_name: str = "first_name", last_name: str = "last_name") -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def first_utf16_unit(text: Column) -> Column:
    """Return the first UTF-16 code unit (the high surrogate for an emoji), or null if empty."""
    code_point = F.ascii(text)
    high_surrogate = 0xD800 + F.shiftright(code_point - 0x10000, 10)
    return F.when(code_point > 0xFFFF, high_surrogate).when(text != "", code_point)


def words(text: Column | str) -> Column:
    """Extract the distinct lowercased words from ``text``."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    normalized = F.translate(
        F.trim(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit(""))


def safe_folder_name(name: Column) -> Column:
    """Return ``name`` if it is safe on all file systems, otherwise its SHA-256 digest."""
    return F.when(name.rlike(r"\A[\w.-]{1,200}\z"), name).otherwise(F.sha2(name, 256))


def alphanumeric_code(length: int, *seeds: Column) -> Column:
    """Generate a deterministic code of up to ten ASCII letters and digits from ``seeds``."""
    base = len(ALPHANUMERIC)
    hash_value = F.pmod(F.xxhash64(*seeds), F.lit(base**length))
    digits = [
        floor_divide(hash_value, base**position) % base for position in range(length)
    ]
    return F.concat(
        *[F.substring(F.lit(ALPHANUMERIC), d.cast("int") + 1, 1) for d in digits]
    )
