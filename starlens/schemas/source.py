"""Source tables: the staged tables with snake_case names, array columns and enforced keys."""

from starlens.schemas import staged
from starlens.schemas.table import Table

AKAS = staged.AKAS
EPISODE = staged.EPISODE
TITLE_PRINCIPALS = staged.TITLE_PRINCIPALS

CREW = Table(
    "crew",
    {"tconst": "string", "directors": "array<string>", "writers": "array<string>"},
    key=("tconst",),
    required=("tconst",),
)

NAME_BASICS = Table(
    "name_basics",
    {
        "nconst": "string",
        "primary_name": "string",
        "birth_year": "int",
        "death_year": "int",
        "known_for_titles": "array<string>",
        "primary_profession": "array<string>",
    },
    key=("nconst",),
    required=("nconst",),
)

RATINGS = Table(
    "ratings",
    {"tconst": "string", "average_rating": "decimal(3,1)", "num_votes": "int"},
    key=("tconst",),
    required=("tconst",),
)

TITLE_BASICS = Table(
    "title_basics",
    {
        "tconst": "string",
        "title_type": "string",
        "primary_title": "string",
        "original_title": "string",
        "is_adult": "boolean",
        "start_year": "int",
        "end_year": "int",
        "runtime_minutes": "bigint",
        "genres": "array<string>",
    },
    key=("tconst",),
    required=("tconst",),
)

# Each source table is named after its dataset.
TABLES = (AKAS, CREW, EPISODE, NAME_BASICS, TITLE_PRINCIPALS, RATINGS, TITLE_BASICS)

# Foreign key columns that reference a title or a person. Not enforced on load.
REFERENCES = {
    TITLE_BASICS: {
        AKAS: ("title_id",),
        EPISODE: ("tconst", "parent_tconst"),
        TITLE_PRINCIPALS: ("tconst",),
        RATINGS: ("tconst",),
    },
    NAME_BASICS: {TITLE_PRINCIPALS: ("nconst",)},
}

# Array columns of foreign keys, also not enforced.
LIST_REFERENCES = {
    TITLE_BASICS: {NAME_BASICS: ("known_for_titles",)},
    NAME_BASICS: {CREW: ("directors", "writers")},
}


def list_columns(table: Table) -> list[str]:
    """Return the names of the table's string array columns."""
    return [
        name for name, sql_type in table.types.items() if sql_type == "array<string>"
    ]
