"""Staged tables: one per dump, with columns in file order and lists still comma-separated."""

from dataclasses import replace

from starlens.schemas.table import Table

AKAS = Table(
    "akas",
    {
        "title_id": "string",
        "ordering": "int",
        "title": "string",
        "region": "string",
        "language": "string",
        "types": "string",
        "attributes": "string",
        "is_original_title": "boolean",
    },
    key=("title_id", "ordering"),
    required=("title_id", "ordering"),
)

TITLE_BASICS = Table(
    "title_basics_import",
    {
        "tconst": "string",
        "titletype": "string",
        "primarytitle": "string",
        "originaltitle": "string",
        "isadult": "boolean",
        "startyear": "int",
        "endyear": "int",
        "runtimeminutes": "int",
        "genres": "string",
    },
    key=("tconst",),
    required=("tconst",),
)

CREW = Table(
    "crew_import",
    {"tconst": "string", "directors": "string", "writers": "string"},
    key=("tconst",),
    required=("tconst",),
)

EPISODE = Table(
    "episode",
    {
        "tconst": "string",
        "parent_tconst": "string",
        "season_number": "int",
        "episode_number": "int",
    },
    key=("tconst",),
    required=("tconst", "parent_tconst"),
)

RATINGS = Table(
    "ratings",
    {"tconst": "string", "averagerating": "decimal(3,1)", "numvotes": "int"},
    key=("tconst",),
    required=("tconst",),
)

NAME_BASICS = Table(
    "name_basics_import",
    {
        "nconst": "string",
        "primaryname": "string",
        "birthyear": "int",
        "deathyear": "int",
        "primaryprofession": "string",
        "knownfortitles": "string",
    },
    key=("nconst",),
    required=("nconst",),
)

TITLE_PRINCIPALS = Table(
    "title_principals",
    {
        "tconst": "string",
        "ordering": "int",
        "nconst": "string",
        "category": "string",
        "job": "string",
        "characters": "string",
    },
    key=("tconst", "ordering"),
    required=("tconst", "ordering"),
)

# Maps each dataset in a delivery to its staged table.
DATASETS = {
    "akas": AKAS,
    "title_basics": TITLE_BASICS,
    "crew": CREW,
    "episode": EPISODE,
    "ratings": RATINGS,
    "name_basics": NAME_BASICS,
    "title_principals": TITLE_PRINCIPALS,
}

# The raw, unparsed lines of a delivery. Line 1 of each file is its header.
DUMP_LINES = Table(
    "dump_lines",
    {
        "line_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    key=("line_id",),
)

# The raw lines of the next delivery.
NEXT_DUMP_LINES = replace(DUMP_LINES, name="next_dump_lines")

# Rating updates carry new totals, not deltas, and may arrive late or be duplicated.
RATING_UPDATES = Table(
    "rating_updates",
    {
        "update_id": "bigint",
        "tconst": "string",
        "averagerating": "decimal(3,1)",
        "numvotes": "int",
        "dumped_at": "timestamp",
        "received_at": "timestamp",
    },
    key=("update_id",),
)


def to_staged_column(source_column: str) -> str:
    """Map a snake_case source column name to its staged column name."""
    staged_columns = {name for table in DATASETS.values() for name in table.columns}
    return (
        source_column
        if source_column in staged_columns
        else source_column.replace("_", "")
    )
