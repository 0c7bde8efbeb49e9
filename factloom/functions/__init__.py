"""Column expressions shared by the operators: text, numbers, JSON, fingerprints."""

from factloom.functions.fingerprint import (
    fingerprint,
    fingerprint_of_double,
    fingerprint_of_stored,
    fingerprint_text,
)
from factloom.functions.numbers import (
    byte_size_text,
    decimal_text,
    indonesian_number,
    number_text,
    rounded_out_of_range,
    storage_decimal,
    value_prefix,
    value_stripped,
    year_prefix,
    year_stripped,
)
from factloom.functions.text import (
    base_name,
    clean_text,
    fold_key,
    fold_text,
    is_blank,
    lower_extension,
    shorten_label,
    trim_ws,
)

__all__ = [
    "base_name", "byte_size_text", "clean_text", "decimal_text", "fingerprint",
    "fingerprint_of_double", "fingerprint_of_stored", "fingerprint_text",
    "fold_key", "fold_text", "indonesian_number", "is_blank", "lower_extension",
    "number_text", "rounded_out_of_range", "shorten_label", "storage_decimal",
    "trim_ws", "value_prefix", "value_stripped", "year_prefix", "year_stripped",
]
