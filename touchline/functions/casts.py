"""Expressions for cleaning and casting the feed's string values.

Spark's built-in casts are more permissive than the feed's format: they ignore control characters and
parse `NaN`, `1d` or hexadecimal as doubles. Numeric values are therefore validated with a regex.
"""

import sys

from touchline.functions.columns import literal

INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def clean_text(text: str) -> str:
    """Trim spaces from `text` and convert empty strings to null. Tabs and non-breaking spaces are preserved."""
    return f"nullif(trim({text}), '')"


def tolerant_int(text: str) -> str:
    """Cast `text` to a 32-bit integer, returning null for invalid values, including `3.0`."""
    # Most values are a single digit, which the cast validates correctly without the regex.
    is_well_formed = f"octet_length({text}) = 1 OR {text} RLIKE r'{INTEGER_PATTERN}'"
    return f"try_cast(if({is_well_formed}, {text}, NULL) AS INT)"


def strict_int(text: str) -> str:
    """Cast `text` to a 32-bit integer, preserving nulls and failing the job on invalid values."""
    error_message = f"concat({literal(f'{text} is not an integer: ')}, {text})"
    return f"if({text} IS NULL, NULL, coalesce({tolerant_int(text)}, raise_error({error_message})))"


def tolerant_double(text: str) -> str:
    """Cast decimal or scientific notation to a finite double, returning null for invalid values."""
    cast_expr = f"try_cast({text} AS DOUBLE)"
    # Values of up to four characters cannot overflow, so most odds avoid a second parse.
    is_finite = (
        f"octet_length({text}) <= 4 OR abs({cast_expr}) <= {sys.float_info.max}D"
    )
    return f"if({text} RLIKE r'{DECIMAL_PATTERN}' AND ({is_finite}), {cast_expr}, NULL)"
