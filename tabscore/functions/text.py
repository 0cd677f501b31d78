"""String functions for parsing numbers, splitting lines, grouping labels and formatting numbers for display."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    replace,
    split,
    when,
)

from tabscore.functions.numeric import finite

# A decimal number with optional sign, point and exponent. Spark's cast also accepts "nan", "1d" and "0x1p3".
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends. Avoids ``$``, which also matches before a trailing newline."""
    return rf"\A(?:{pattern})\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, allowing surrounding spaces. Invalid or non-finite input yields null."""
    return when(
        text.rlike(anchor_pattern(f" *{DECIMAL_PATTERN} *")),
        finite(text.try_cast("double")),
    )


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF. A trailing newline produces an empty last element."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def group_labels(
    label: Column, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map ``label`` to the name of its group, or to ``default`` if it is null or unmatched."""
    return coalesce(
        *[when(label.isin(*members), name) for name, members in groups.items()],
        lit(default),
    )


def format_fixed(value: Column, decimals: int, suffix: str = "") -> Column:
    """Format a number to fixed decimals, rounded half-even, without thousands separators: ``12.30%`` or ``0.492x``."""
    return when(
        value.isNotNull(),
        format_string(f"%.{decimals}f%s", bround(value, decimals), lit(suffix)),
    )


def format_money(value: Column) -> Column:
    """Format an amount as ``$1,234.50``, or ``$-1,234.50`` if negative."""
    return concat(lit("$"), format_number(value, 2))
