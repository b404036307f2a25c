"""Reference SQL for the expected results of the data quality checks."""

from starlens.sources.sql import (
    CATALOGUE_CTES,
    DELIVERY_CTES,
    parse_boolean_sql,
    parse_integer_sql,
    items,
    rating,
)

_TITLE_IDS = "(SELECT tconst FROM title_basics_import)"
_PERSON_IDS = "(SELECT nconst FROM name_basics_import)"

CHECK_PRIMARY_KEYS = f"""
    WITH {DELIVERY_CTES}
    SELECT dataset, key_id, key_ordering, count(*) AS row_count,
           count(DISTINCT list_transform(f, lambda v, i: CASE lower(layout[i])
               WHEN 'i' THEN ({parse_integer_sql("v")})::TEXT WHEN 'f' THEN ({parse_boolean_sql("v")})::TEXT
               WHEN 'r' THEN ({rating("v")})::TEXT ELSE v END)) AS versions
    FROM good_lines GROUP BY 1, 2, 3 HAVING count(*) > 1"""

CHECK_ORIGINAL_TITLES = f"""
    SELECT title_id, count(*) AS original_rows, min(ordering) AS first_ordering,
           list_sort(list_distinct(list(language))) AS languages
    FROM (SELECT DISTINCT * FROM akas) WHERE is_original_title AND title_id IN {_TITLE_IDS}
    GROUP BY title_id HAVING count(*) > 1"""

# Omits the fingerprint column, since any good hash function is acceptable.
CHECK_ROLE_FINGERPRINTS = """
    SELECT *, count(*) OVER (PARTITION BY lookup_text) AS roles_alike FROM (
        SELECT DISTINCT category, job, characters AS character_name,
               coalesce(category, '<<NULL>>') || '|' || coalesce(job, '<<NULL>>') || '|'
                   || coalesce(characters, '<<NULL>>') AS lookup_text
        FROM title_principals)"""

CHECK_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, column_name IN {required_columns} AS required,
               row_count, row_count - filled AS null_count,
               NOT (required AND filled < row_count) AS passed
        FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))"""
    for table, required_columns in {
        "akas": ["title_id", "ordering"],
        "crew_import": ["tconst"],
        "episode": ["tconst", "parent_tconst"],
        "name_basics_import": ["nconst"],
        "title_principals": ["tconst", "ordering"],
        "ratings": ["tconst"],
        "title_basics_import": ["tconst"],
    }.items()
)

CHECK_COLUMN_LIMITS = f"""
    WITH {CATALOGUE_CTES}, roles AS (SELECT DISTINCT category, job, characters FROM title_principals)
""" + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {max_length} AS max_length,
               count(*) FILTER (length({expr}) > {max_length}) AS too_long,
               coalesce(max(length({expr})), 0)::INT AS longest
        FROM {relation}"""
    for column, max_length, expr, relation in [
        ("primary_name", 255, "primaryname", "name_basics_import"),
        *(
            (
                f"profession_{n}",
                100,
                f"{items('primaryprofession')}[{n}]",
                "name_basics_import",
            )
            for n in (1, 2, 3)
        ),
        ("job", 300, "job", "roles"),
        ("character_name", 500, "characters", "roles"),
        ("title_type", 50, "titletype", "titles"),
        *((f"genre_{n}", 50, f"genre_list[{n}]", "titles") for n in (1, 2, 3)),
        ("parent_tconst", 15, "parent_tconst", "titles JOIN episode USING (tconst)"),
        (
            "title_language",
            50,
            "title_language",
            "titles JOIN original_languages USING (tconst)",
        ),
    ]
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS child_column, {column} AS missing_id, count(*) AS child_rows
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN {parent_ids} GROUP BY {column}"""
    for table, column, parent_ids in [
        ("akas", "title_id", _TITLE_IDS),
        ("episode", "tconst", _TITLE_IDS),
        ("episode", "parent_tconst", _TITLE_IDS),
        ("title_principals", "tconst", _TITLE_IDS),
        ("ratings", "tconst", _TITLE_IDS),
        ("title_principals", "nconst", _PERSON_IDS),
    ]
)

CHECK_LIST_REFERENCES = " UNION ALL ".join(
    f"""SELECT * FROM (
            SELECT '{column}' AS list_name, {key} AS owner_id,
                   generate_subscripts({items(column)}, 1)::INT AS item_no,
                   unnest({items(column)}) AS missing_id
            FROM {table})
        WHERE missing_id NOT IN {parent_ids}"""
    for table, key, column, parent_ids in [
        ("crew_import", "tconst", "directors", _PERSON_IDS),
        ("crew_import", "tconst", "writers", _PERSON_IDS),
        ("name_basics_import", "nconst", "knownfortitles", _TITLE_IDS),
    ]
)

RECONCILE_FACT_ROWS = f"""
    WITH outcomes(fact, outcome) AS (
        SELECT 'fact_title_ratings', unnest(['unknown_title', 'no_start_year', 'loaded'])
        UNION ALL SELECT 'fact_title_principals',
            unnest(['repeat', 'unknown_title', 'null_person', 'unknown_person', 'loaded'])),
    judged(fact, outcome, tconst) AS (
        SELECT 'fact_title_ratings',
               CASE WHEN tconst NOT IN {_TITLE_IDS} THEN 'unknown_title'
                    WHEN startyear IS NULL THEN 'no_start_year' ELSE 'loaded' END, tconst
        FROM ratings LEFT JOIN title_basics_import USING (tconst)
        UNION ALL
        SELECT 'fact_title_principals',
               CASE WHEN row_number() OVER (PARTITION BY tconst, ordering) > 1 THEN 'repeat'
                    WHEN tconst NOT IN {_TITLE_IDS} THEN 'unknown_title'
                    WHEN nconst IS NULL THEN 'null_person'
                    WHEN nconst NOT IN {_PERSON_IDS} THEN 'unknown_person' ELSE 'loaded' END, tconst
        FROM title_principals)
    SELECT fact, outcome, count(tconst) AS source_rows
    FROM outcomes LEFT JOIN judged USING (fact, outcome) GROUP BY fact, outcome"""

RECONCILE_CREW_CREDITS = f"""
    WITH listed AS (
        SELECT * FROM (
            SELECT tconst, unnest({items("directors")}) AS nconst, 'director' AS category
            FROM crew_import
            UNION SELECT tconst, unnest({items("writers")}), 'writer' FROM crew_import)
        WHERE nconst != ''),
    credited AS (
        SELECT tconst, nconst, category FROM title_principals
        WHERE category IN ('director', 'writer') AND nconst IS NOT NULL)
    SELECT *, 'crew_import' AS found_in FROM (FROM listed EXCEPT FROM credited)
    UNION ALL SELECT *, 'title_principals' FROM (FROM credited EXCEPT FROM listed)"""

PREVIEW_DELIVERY = f"WITH {DELIVERY_CTES} " + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) FILTER (n = 1 AND known IS NULL) AS new_keys,
               count(*) FILTER (n = 1 AND known AND same IS NULL) AS changed_keys,
               count(*) FILTER (n = 1 AND same) AS unchanged_keys,
               count(*) FILTER (n > 1) AS conflicting_keys
        FROM (SELECT {key}, count(*) AS n FROM (SELECT DISTINCT * FROM good_{dataset}) GROUP BY ALL)
        LEFT JOIN (SELECT DISTINCT {key}, true AS known FROM {table}) USING ({key})
        LEFT JOIN (SELECT {key}, true AS same FROM (FROM good_{dataset} INTERSECT FROM {table}))
            USING ({key})
        HAVING count(*) > 0"""
    for dataset, table, key in [
        ("akas", "akas", "title_id, ordering"),
        ("title_basics", "title_basics_import", "tconst"),
        ("crew", "crew_import", "tconst"),
        ("episode", "episode", "tconst"),
        ("ratings", "ratings", "tconst"),
        ("name_basics", "name_basics_import", "nconst"),
        ("title_principals", "title_principals", "tconst, ordering"),
    ]
)

_EPISODE_YEARS = """
    title_basics_import e JOIN episode USING (tconst)
    JOIN title_basics_import p ON p.tconst = parent_tconst"""

CHECK_PLAUSIBLE_VALUES = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count({is_valid}) AS checked_rows,
               count(*) FILTER (NOT ({is_valid})) AS offenders,
               min({key}) FILTER (NOT ({is_valid})) AS example_id
        FROM {relation}"""
    for relation, key, rules in [
        (
            "title_basics_import",
            "tconst",
            {
                "ends_before_start": "startyear <= endyear",
                "runtime_not_within_a_day": "runtimeminutes > 0 AND runtimeminutes <= 24 * 60",
            },
        ),
        (
            "name_basics_import",
            "nconst",
            {
                "dies_before_birth": "birthyear <= deathyear",
                "lives_over_125_years": "deathyear <= birthyear::BIGINT + 125",
            },
        ),
        (
            "ratings",
            "tconst",
            {
                "rating_off_scale": "averagerating >= 1 AND averagerating <= 10",
                "rating_without_voters": "numvotes > 0",
            },
        ),
        (
            _EPISODE_YEARS,
            "e.tconst",
            {"starts_before_parent": "p.startyear <= e.startyear"},
        ),
    ]
    for rule, is_valid in rules.items()
)

CHECK_EPISODE_NUMBERS = """
    SELECT parent_tconst, season_number, max(episode_number) AS last_number,
           last_number - count(DISTINCT episode_number) AS missing_numbers,
           count(DISTINCT episode_number) FILTER (alike > 1) AS repeated_numbers
    FROM (SELECT *, count(*) OVER (PARTITION BY parent_tconst, season_number, episode_number) alike
          FROM episode WHERE season_number IS NOT NULL AND episode_number > 0)
    GROUP BY parent_tconst, season_number HAVING missing_numbers + repeated_numbers > 0"""
