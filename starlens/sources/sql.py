"""Shared SQL fragments for the `sql` modules, which define each query's reference implementation.

The statements run on DuckDB, against views named after the staged tables. They favour readability
over performance and share no code with the Spark jobs, so the tests can compare the two.
"""


def items(column: str) -> str:
    """Return SQL that splits a comma-separated string into a list."""
    return f"(CASE WHEN {column} = '' THEN [] ELSE string_split({column}, ',') END)"


def rounded_mean_sql(column: str) -> str:
    """Return SQL for the mean to two decimals, rounded half away from zero in integer arithmetic."""
    sum_tenths = f"sum(({column} * 10)::BIGINT)"
    count = f"nullif(count({column}), 0)"
    return f"(sign({sum_tenths}) * ((abs({sum_tenths}) * 20 + {count}) // (2 * {count})))::DOUBLE / 100"


def parse_integer_sql(field: str) -> str:
    """Return SQL that parses a dump field as an integer, or null if invalid."""
    matches_format = f"regexp_full_match({field}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {matches_format} THEN try_cast(trim({field}, ' ') AS INT) END"


def parse_boolean_sql(field: str) -> str:
    """Return SQL that parses a dump field as a boolean, or null if invalid."""
    return f"CASE trim({field}, ' ') WHEN '1' THEN true WHEN '0' THEN false END"


def rating(field: str) -> str:
    """Return SQL that parses a dump field as a rating, or null if invalid."""
    matches_format = f"regexp_full_match({field}, ' *[+-]?[0-9]+([.][0-9]+)? *')"
    truncated = f"regexp_extract({field}, '[+-]?[0-9]+([.][0-9][0-9]?)?')"
    rounded = f"round(try_cast({truncated} AS DECIMAL(18,2)), 1)"
    return f"CASE WHEN {matches_format} THEN try_cast({rounded} AS DECIMAL(3,1)) END"


BROAD_TYPE = """
    CASE WHEN titletype IN ('tvEpisode', 'tvMiniSeries', 'tvMovie', 'tvPilot', 'tvSeries',
                            'tvShort', 'tvSpecial') THEN 'Television'
         WHEN titletype IN ('movie', 'short', 'video') THEN 'Film'
         ELSE 'Other' END"""

# Defines titles, rated, movies, original_languages and credits.
CATALOGUE_CTES = f"""
    titles AS (
        SELECT *, {items("genres")} AS genre_list, {items("genres")}[1] AS genre,
               (floor(startyear / 10) * 10)::INT AS "decade", {BROAD_TYPE} AS broad_type
        FROM title_basics_import),
    rated AS (SELECT * FROM ratings JOIN titles USING (tconst) WHERE startyear IS NOT NULL),
    movies AS (SELECT * FROM rated WHERE titletype = 'movie'),
    original_languages AS (
        SELECT title_id AS tconst, language AS title_language FROM akas WHERE is_original_title
        QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY ordering) = 1),
    credits AS (
        SELECT DISTINCT * FROM title_principals
        WHERE tconst IN (SELECT tconst FROM title_basics_import)
          AND nconst IN (SELECT nconst FROM name_basics_import))"""

# Defines layouts, split_lines, faults, good_lines and typed rows as good_<dataset>. A layout has
# one letter per field: text, integer, flag or rating, in upper case if the field is required.
DELIVERY_CTES = rf"""
    layouts(dataset, layout) AS (VALUES
        ('akas', 'TItttttf'), ('title_basics', 'Ttttfiiit'), ('crew', 'Ttt'), ('episode', 'TTii'),
        ('ratings', 'Tri'), ('name_basics', 'Ttiitt'), ('title_principals', 'TItttt')),
    split_lines AS MATERIALIZED (
        SELECT *, list_transform(string_split(line, chr(9)), lambda raw:
            CASE WHEN raw != '\N' THEN coalesce(array_to_string(list_transform(
                regexp_extract_all(raw, '(?s)\\.?|[^\\]+'), lambda token:
                CASE token WHEN '\b' THEN chr(8) WHEN '\f' THEN chr(12) WHEN '\n' THEN chr(10)
                           WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9) WHEN '\v' THEN chr(11)
                           ELSE regexp_replace(token, '^\\', '') END), ''), '') END) AS f
        FROM dump_lines JOIN layouts USING (dataset) WHERE line_no != 1),
    single_fields AS (
        SELECT line_id, field_no::INT AS field_no, layout[field_no] AS kind, f[field_no] AS field
        FROM split_lines, unnest(range(1, len(f) + 1)) AS positions(field_no)
        WHERE len(f) = length(layout)),
    faults AS MATERIALIZED (
        SELECT line_id, 'field_count' AS reason, NULL::INT AS field_no
        FROM split_lines WHERE len(f) != length(layout)
        UNION ALL
        SELECT line_id, if(field IS NULL, 'null_required', 'bad_value'), field_no
        FROM single_fields
        WHERE CASE WHEN field IS NULL THEN kind = upper(kind)
                   WHEN lower(kind) = 'i' THEN {parse_integer_sql("field")} IS NULL
                   WHEN kind = 'f' THEN {parse_boolean_sql("field")} IS NULL
                   WHEN kind = 'r' THEN {rating("field")} IS NULL END
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY field_no) = 1),
    good_lines AS (
        SELECT *, f[1] AS key_id, if(layout[2] = 'I', {parse_integer_sql("f[2]")}, NULL) AS key_ordering
        FROM split_lines ANTI JOIN faults USING (line_id)),
    good_akas AS (
        SELECT f[1] AS title_id, {parse_integer_sql("f[2]")} AS ordering, f[3] AS title, f[4] AS region,
               f[5] AS language, f[6] AS types, f[7] AS attributes,
               {parse_boolean_sql("f[8]")} AS is_original_title
        FROM good_lines WHERE dataset = 'akas'),
    good_title_basics AS (
        SELECT f[1] AS tconst, f[2] AS titletype, f[3] AS primarytitle, f[4] AS originaltitle,
               {parse_boolean_sql("f[5]")} AS isadult, {parse_integer_sql("f[6]")} AS startyear,
               {parse_integer_sql("f[7]")} AS endyear, {parse_integer_sql("f[8]")} AS runtimeminutes, f[9] AS genres
        FROM good_lines WHERE dataset = 'title_basics'),
    good_crew AS (
        SELECT f[1] AS tconst, f[2] AS directors, f[3] AS writers
        FROM good_lines WHERE dataset = 'crew'),
    good_episode AS (
        SELECT f[1] AS tconst, f[2] AS parent_tconst, {parse_integer_sql("f[3]")} AS season_number,
               {parse_integer_sql("f[4]")} AS episode_number
        FROM good_lines WHERE dataset = 'episode'),
    good_ratings AS (
        SELECT f[1] AS tconst, {rating("f[2]")} AS average_rating, {parse_integer_sql("f[3]")} AS num_votes
        FROM good_lines WHERE dataset = 'ratings'),
    good_name_basics AS (
        SELECT f[1] AS nconst, f[2] AS primaryname, {parse_integer_sql("f[3]")} AS birthyear,
               {parse_integer_sql("f[4]")} AS deathyear, f[5] AS primaryprofession, f[6] AS knownfortitles
        FROM good_lines WHERE dataset = 'name_basics'),
    good_title_principals AS (
        SELECT f[1] AS tconst, {parse_integer_sql("f[2]")} AS ordering, f[3] AS nconst, f[4] AS category,
               f[5] AS job, f[6] AS characters
        FROM good_lines WHERE dataset = 'title_principals')"""


# Maps each source dataset of the star schema to its staged table and key columns.
_STAR_SOURCES = {
    "title_basics": ("title_basics_import", "tconst"),
    "name_basics": ("name_basics_import", "nconst"),
    "akas": ("akas", "title_id, ordering"),
    "episode": ("episode", "tconst"),
    "ratings": ("ratings", "tconst"),
    "title_principals": ("title_principals", "tconst, ordering"),
}

_RETAINED_CREDITS_FILTER = """
    tconst NOT IN (SELECT tconst FROM accepted_title_principals)
    OR (tconst, ordering) IN (SELECT (tconst, ordering) FROM good_title_principals)
    OR tconst IN (SELECT f[1] FROM split_lines SEMI JOIN faults USING (line_id)
                  WHERE dataset = 'title_principals')"""


def with_deliveries_applied(statement: str, *delivery_tables: str) -> str:
    """Wrap a statement so it reads the staged tables with each delivery merged in, in order."""
    for delivery_table in reversed(delivery_tables):
        merge_ctes = ", ".join(
            f"""accepted_{name} AS (
                    FROM (SELECT DISTINCT * FROM good_{name})
                    QUALIFY count(*) OVER (PARTITION BY {key}) = 1),
                merged_{name} AS (
                    FROM {table} ANTI JOIN accepted_{name} USING ({key})
                    WHERE {_RETAINED_CREDITS_FILTER if name == "title_principals" else "true"}
                    UNION ALL FROM accepted_{name})"""
            for name, (table, key) in _STAR_SOURCES.items()
        )
        alias_ctes = ", ".join(
            f"{t} AS (FROM merged_{n})" for n, (t, _) in _STAR_SOURCES.items()
        )
        delivery_ctes = DELIVERY_CTES.replace(
            "FROM dump_lines", f"FROM {delivery_table}"
        )
        statement = f"WITH {delivery_ctes}, {merge_ctes} FROM (WITH {alias_ctes} FROM ({statement}))"
    return statement
