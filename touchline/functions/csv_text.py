"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader maps columns by position across files and truncates rows with extra fields. The
feed's header varies between files, so its text is parsed with SQL expressions instead.
"""

from touchline.functions.columns import is_in

# Tokens that represent a missing value in the feed, whether quoted or not.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a comma and the field after it. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def csv_lines(body: str) -> str:
    """Split `body` into lines, removing the byte-order mark and line endings."""
    return rf"split(if(startswith({body}, '\uFEFF'), substring({body}, 2), {body}), r'\r?\n')"


def csv_fields(line: str) -> str:
    """Split `line` into fields and unquote them."""
    tokens = f"regexp_extract_all(concat(',', {line}), r'{_FIELD_PATTERN}', 1)"
    unescaped_token = """replace(substring(token, 2, length(token) - 2), '""', '"')"""
    unquoted_fields = f"""transform({tokens}, token -> if(token LIKE '"%"', {unescaped_token}, token))"""
    return f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""


def has_more_fields(line: str, max_fields: str) -> str:
    """Check whether `line` has more than `max_fields` fields. Only lines with enough commas are parsed."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ',', ''))"
    return f"({comma_count} >= {max_fields} AND array_size({csv_fields(line)}) > {max_fields})"


def null_if_missing(field: str) -> str:
    return f"if({is_in(field, MISSING_VALUE_TOKENS)}, NULL, {field})"
