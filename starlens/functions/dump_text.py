r"""SQL expressions for parsing the dump text format.

Fields are tab-separated and quotes are literal. A field of `\N` is null, `\b \f \n \r \t \v` are
control characters, and any other escaped character is read literally. Spark's CSV reader can't be
configured for this format: it skips empty lines and reads empty strings as null.
"""

from starlens.schemas.table import Table

NULL_MARKER = r"\N"
_OR_NULL_PATTERN = r"|\\N"

# Code point for each escape letter. `t` is handled separately.
_CONTROL_ESCAPES = {"b": 8, "f": 12, "n": 10, "r": 13, "v": 11}

# Valid format for each type. A cast alone would also accept "yes", "1e1" or ".5".
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "boolean": r"[01]",
    "decimal(3,1)": r"[+-]?[0-9]+(\.[0-9]+)?",
}

# Common formats whose values are guaranteed to be in range.
_FAST_PATH_PATTERNS = {
    "string": r"[^\t\\]*+",
    "int": r"[0-9]{1,9}",
    "boolean": r"[01]",
    "decimal(3,1)": r"[0-9]{1,2}\.[0-9]",
}


def is_null_sql(field: str) -> str:
    """Return a SQL predicate that checks whether a raw field is the null marker."""
    return f"{field} = r'{NULL_MARKER}'"


def value_sql(field: str, sql_type: str) -> str:
    """Return SQL that parses a raw field as `sql_type`.

    Null markers, malformed values and out-of-range values all become null.
    """
    if sql_type == "string":
        decoded = f"IF({is_null_sql(field)}, NULL, {_unescape_sql(field)})"
        return rf"IF(contains({field}, '\\'), {decoded}, {field})"
    # Control escapes and escaped backslashes are never valid in a number, so skip decoding them.
    text = rf"replace(replace({field}, '\\\\', '?'), '\\', '')"
    pattern = rf"\A *{_TYPE_PATTERNS[sql_type]} *\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast(trim({text}) AS {sql_type}), NULL)"


def fast_path_check_sql(line: str, table: Table) -> str:
    """Return a cheap SQL predicate that accepts nearly all valid lines and no invalid ones."""
    field_patterns = (
        f"(?:{_FAST_PATH_PATTERNS[sql_type]}{'' if name in table.required else _OR_NULL_PATTERN})"
        for name, sql_type in table.types.items()
    )
    pattern = r"\A" + r"\t".join(field_patterns) + r"\z"
    return f"{line} RLIKE r'{pattern}'"


def _unescape_sql(field: str) -> str:
    # Fields never contain raw tabs, so use tabs as placeholders for escaped backslashes. Every
    # remaining backslash then starts an escape. Escaped tabs are reduced to backslashes last, and
    # the final translate swaps the two characters back.
    text = rf"replace({field}, '\\\\', '\t')"
    for letter, code_point in _CONTROL_ESCAPES.items():
        text = rf"replace({text}, '\\{letter}', chr({code_point}))"
    text = rf"replace(regexp_replace({text}, r'\\(?!t)', ''), '\\t', '\\')"
    return rf"translate({text}, '\t\\', '\\\t')"
