"""Star schema: four dimension tables and two fact tables."""

from starlens.schemas.table import Table

DIM_DATE = Table(
    "dim_date",
    {"date_key": "int", "year": "int", "decade": "int", "century": "int"},
    key=("date_key",),
    required=("date_key", "year", "decade", "century"),
)

DIM_PERSON = Table(
    "dim_person",
    {
        "person_key": "bigint",
        "nconstid": "string",
        "primary_name": "string",
        "birth_year": "int",
        "death_year": "int",
        "profession_1": "string",
        "profession_2": "string",
        "profession_3": "string",
    },
    key=("nconstid",),
    surrogate="person_key",
    required=("person_key", "nconstid"),
    max_lengths={
        "primary_name": 255,
        "profession_1": 100,
        "profession_2": 100,
        "profession_3": 100,
    },
)

DIM_ROLE = Table(
    "dim_role",
    {
        "role_key": "bigint",
        "category": "string",
        "job": "string",
        "character_name": "string",
    },
    key=("category", "job", "character_name"),
    surrogate="role_key",
    required=("role_key",),
    max_lengths={"job": 300, "character_name": 500},
)

DIM_TITLE = Table(
    "dim_title",
    {
        "title_key": "bigint",
        "tconstid": "string",
        "title_type": "string",
        "parent_tconst": "string",
        "primary_title": "string",
        "original_title": "string",
        "title_language": "string",
        "is_adult": "boolean",
        "start_year": "int",
        "end_year": "int",
        "episode_number": "int",
        "season_number": "int",
        "genre_1": "string",
        "genre_2": "string",
        "genre_3": "string",
    },
    key=("tconstid",),
    surrogate="title_key",
    required=("title_key", "tconstid"),
    max_lengths={
        "title_type": 50,
        "parent_tconst": 15,
        "title_language": 50,
        "genre_1": 50,
        "genre_2": 50,
        "genre_3": 50,
    },
)

FACT_RATINGS = Table(
    "fact_title_ratings",
    {
        "title_key": "bigint",
        "date_key": "int",
        "average_rating": "decimal(3,1)",
        "num_votes": "int",
    },
    key=("title_key",),
    required=("title_key", "date_key"),
    references={"title_key": DIM_TITLE, "date_key": DIM_DATE},
    sorted_by=("num_votes",),
)

FACT_CREDITS = Table(
    "fact_title_principals",
    {
        "title_key": "bigint",
        "person_key": "bigint",
        "role_key": "bigint",
        "principal_ordering": "int",
    },
    key=("title_key", "person_key", "role_key", "principal_ordering"),
    required=("title_key", "person_key", "role_key", "principal_ordering"),
    references={"title_key": DIM_TITLE, "person_key": DIM_PERSON, "role_key": DIM_ROLE},
    sorted_by=("person_key",),
)

DIMENSIONS = (DIM_DATE, DIM_PERSON, DIM_ROLE, DIM_TITLE)
FACTS = (FACT_RATINGS, FACT_CREDITS)

# In build order.
TABLES = DIMENSIONS + FACTS

# Tables that depend on star schema keys are named after a star table or use one of these prefixes.
BRIDGE_PREFIX = "bridge"
DELIVERY_PREFIX = "delivery"
