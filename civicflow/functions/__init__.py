"""Column expressions shared by the operators: text parsing and standard labels."""

from civicflow.functions.parsing import (
    SEX_LABELS,
    code_prefix,
    file_id_of,
    fold_accents,
    is_nine_digit_code,
    name_after_code,
    nfc,
    parse_count,
    parse_decimal,
    standard_sex,
)

__all__ = [
    "SEX_LABELS",
    "code_prefix",
    "file_id_of",
    "fold_accents",
    "is_nine_digit_code",
    "name_after_code",
    "nfc",
    "parse_count",
    "parse_decimal",
    "standard_sex",
]
