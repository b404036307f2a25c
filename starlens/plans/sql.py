"""Reference SQL for the load jobs. Surrogate keys are omitted, as their order is unspecified."""

from starlens.schemas import star
from starlens.sources.sql import (
    CATALOGUE_CTES,
    DELIVERY_CTES,
    with_deliveries_applied,
    parse_boolean_sql,
    parse_integer_sql,
    items,
)

_PERSON = f"""
    nconst AS nconstid, primaryname AS primary_name, birthyear AS birth_year,
    deathyear AS death_year, {items("primaryprofession")}[1] AS profession_1,
    {items("primaryprofession")}[2] AS profession_2,
    {items("primaryprofession")}[3] AS profession_3"""

_YEAR = """y::INT AS date_key, y::INT AS "year", (floor(y / 10) * 10)::INT AS "decade",
           (floor(y / 100) * 100)::INT AS "century" """

_YEAR_RANGE = "SELECT unnest(generate_series(min(startyear), max(startyear))) AS y"

_ROLES = "SELECT DISTINCT category, job, characters AS character_name"

_IS_TITLE = "IN (SELECT tconst FROM title_basics_import)"
_IS_PERSON = "IN (SELECT nconst FROM name_basics_import)"

IMPORT_DUMPS = f"""
    WITH {DELIVERY_CTES}
    SELECT dataset,
        (SELECT count(DISTINCT file_name) FROM dump_lines x WHERE x.dataset = l.dataset) AS files,
        (SELECT count(*) FROM split_lines x WHERE x.dataset = l.dataset) AS data_lines,
        (SELECT count(*) FROM good_lines x WHERE x.dataset = l.dataset) AS loaded_rows,
        (SELECT count(*) FROM split_lines x JOIN faults USING (line_id)
         WHERE x.dataset = l.dataset) AS rejected_lines,
        (SELECT coalesce(sum(len(f) - list_count(f)), 0)::BIGINT FROM good_lines x
         WHERE x.dataset = l.dataset) AS null_values
    FROM layouts l"""

IMPORT_FILES_ALL_OR_NOTHING = f"""
    WITH {DELIVERY_CTES}
    SELECT dataset, file_name, if(count(reason) = 0, 'loaded', 'refused') AS status,
           count(*) FILTER (line_no != 1) AS data_lines,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
           if(count(reason) = 0, count(*) FILTER (line_no != 1), 0) AS loaded_rows
    FROM dump_lines JOIN layouts USING (dataset) LEFT JOIN faults USING (line_id)
    GROUP BY dataset, file_name"""

REJECTED_DUMP_LINES = f"""
    WITH {DELIVERY_CTES}
    SELECT line_id, file_name, line_no, reason, field_no, line
    FROM dump_lines JOIN faults USING (line_id)"""

LOAD_TITLE_DUMP = f"WITH {DELIVERY_CTES} SELECT * FROM good_title_basics"

LOAD_PRINCIPALS_DUMP = f"WITH {DELIVERY_CTES} SELECT * FROM good_title_principals"

LOAD_AKAS_DUMP = f"WITH {DELIVERY_CTES} SELECT * FROM good_akas"

LOAD_RATINGS_DUMP = f"WITH {DELIVERY_CTES} SELECT * FROM good_ratings"

PREPARE_SOURCE_TABLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {staged}) AS rows_in,
               count(*) AS rows_out,
               (0 {"".join(f" + coalesce(sum(len({items(c)})), 0)" for c in list_columns)})::BIGINT
                   AS list_items,
               count(*) FILTER (false {"".join(f" OR {c} NOT {_IS_TITLE}" for c in foreign_keys)})
                   AS orphan_rows
        FROM (SELECT DISTINCT * FROM {staged})"""
    for name, staged, list_columns, foreign_keys in [
        ("akas", "akas", [], ["title_id"]),
        ("crew", "crew_import", ["directors", "writers"], []),
        ("episode", "episode", [], ["tconst", "parent_tconst"]),
        (
            "name_basics",
            "name_basics_import",
            ["primaryprofession", "knownfortitles"],
            [],
        ),
        ("title_principals", "title_principals", [], ["tconst"]),
        ("ratings", "ratings", [], ["tconst"]),
        ("title_basics", "title_basics_import", ["genres"], []),
    ]
)

NORMALIZE_CREW = f"""
    SELECT tconst, {items("directors")} AS directors, {items("writers")} AS writers
    FROM crew_import"""

NORMALIZE_NAME_BASICS = f"""
    SELECT nconst, primaryname AS primary_name, birthyear AS birth_year, deathyear AS death_year,
           {items("knownfortitles")} AS known_for_titles,
           {items("primaryprofession")} AS primary_profession
    FROM name_basics_import"""

NORMALIZE_TITLE_BASICS = f"""
    SELECT tconst, titletype AS title_type, primarytitle AS primary_title,
           originaltitle AS original_title, isadult AS is_adult, startyear AS start_year,
           endyear AS end_year, runtimeminutes::BIGINT AS runtime_minutes,
           {items("genres")} AS genres
    FROM title_basics_import"""

BUILD_WAREHOUSE = f"""
    WITH {CATALOGUE_CTES}
    SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM (
        SELECT 'dim_date' AS table_name, count(*) AS row_count, sum(y) AS total
        FROM ({_YEAR_RANGE} FROM titles)
        UNION ALL SELECT 'dim_person', count(*), count(birthyear) FROM name_basics_import
        UNION ALL SELECT 'dim_role', count(*), count(*) - count(job)
        FROM ({_ROLES} FROM title_principals)
        UNION ALL SELECT 'dim_title', count(*), count(episode.tconst)
        FROM titles LEFT JOIN episode ON titles.tconst = episode.tconst
        UNION ALL SELECT 'fact_title_ratings', count(*), sum(numvotes) FROM rated
        UNION ALL SELECT 'fact_title_principals', count(*), sum(ordering) FROM credits)"""

BUILD_DIM_DATE = f"SELECT {_YEAR} FROM ({_YEAR_RANGE} FROM title_basics_import)"

BUILD_DIM_PERSON = f"SELECT {_PERSON} FROM name_basics_import"

BUILD_DIM_ROLE = f"{_ROLES} FROM title_principals"

BUILD_DIM_TITLE = f"""
    WITH {CATALOGUE_CTES}
    SELECT tconst AS tconstid, titletype AS title_type, parent_tconst,
           primarytitle AS primary_title, originaltitle AS original_title, title_language,
           isadult AS is_adult, startyear AS start_year, endyear AS end_year, episode_number,
           season_number, genre_list[1] AS genre_1, genre_list[2] AS genre_2,
           genre_list[3] AS genre_3
    FROM titles LEFT JOIN episode USING (tconst) LEFT JOIN original_languages USING (tconst)"""

BUILD_FACT_TITLE_RATINGS = f"""
    WITH {CATALOGUE_CTES}
    SELECT tconst, startyear AS date_key, averagerating AS average_rating, numvotes AS num_votes
    FROM rated"""

BUILD_FACT_TITLE_PRINCIPALS = f"""
    WITH {CATALOGUE_CTES}
    SELECT tconst, ordering AS principal_ordering, nconst, category, job,
           characters AS character_name
    FROM credits"""

RESUME_WAREHOUSE_BUILD = f"""
    SELECT table_name, step_no, built_in_run, row_count, 0::BIGINT AS dangling_rows
    FROM ({BUILD_WAREHOUSE}) JOIN (VALUES
        ('dim_date', 1, 1), ('dim_person', 2, 1), ('dim_role', 3, 1), ('dim_title', 4, 1),
        ('fact_title_ratings', 5, 2), ('fact_title_principals', 6, 2)
    ) AS steps(table_name, step_no, built_in_run) USING (table_name)"""

LOAD_CREDIT_FACTS_IN_BATCHES = f"""
    WITH {CATALOGUE_CTES}
    SELECT tconst, count(*) AS credits, count(DISTINCT nconst) AS people,
           count(DISTINCT [category, job, characters]) AS roles,
           sum(ordering)::BIGINT AS ordering_sum
    FROM credits GROUP BY tconst"""

LENIENT_DIM_PERSON = f"""
    WITH {DELIVERY_CTES},
    people AS (
        SELECT f[1] AS nconst, f[2] AS primaryname, {parse_integer_sql("f[3]")} AS birthyear,
               {parse_integer_sql("f[4]")} AS deathyear, f[5] AS primaryprofession
        FROM split_lines WHERE dataset = 'name_basics' AND len(f) = 6 AND f[1] IS NOT NULL)
    SELECT * FROM (SELECT DISTINCT {_PERSON} FROM people)
    QUALIFY count(*) OVER (PARTITION BY nconstid) = 1"""

LENIENT_TITLE_ATTRIBUTES = f"""
    WITH {DELIVERY_CTES},
    t AS (FROM split_lines WHERE dataset = 'title_basics' AND len(f) = 9 AND f[1] IS NOT NULL),
    e AS (FROM split_lines WHERE dataset = 'episode' AND len(f) = 4 AND f[2] IS NOT NULL)
    SELECT DISTINCT t.f[1] AS tconstid, t.f[2] AS title_type, t.f[3] AS primary_title,
           {parse_boolean_sql("t.f[5]")} AS is_adult, {parse_integer_sql("t.f[6]")} AS start_year,
           {parse_integer_sql("t.f[7]")} AS end_year, e.f[2] AS parent_tconst,
           {parse_integer_sql("e.f[3]")} AS season_number, {parse_integer_sql("e.f[4]")} AS episode_number,
           {items("t.f[9]")}[1] AS genre_1, {items("t.f[9]")}[2] AS genre_2,
           {items("t.f[9]")}[3] AS genre_3
    FROM t LEFT JOIN e ON t.f[1] = e.f[1]"""

LENIENT_CREDIT_ROLES = rf"""
    SELECT nullif(category, '\N') AS category, nullif(job, '\N') AS job,
           nullif(characters, '\N') AS character_name, count(*) AS source_rows,
           count(*) FILTER ('\N' IN (p.nconst, p.category, p.job, p.characters)) AS cleaned_rows,
           count(*) FILTER (tconst {_IS_TITLE} AND nullif(nconst, '\N') {_IS_PERSON}) AS fact_rows
    FROM (SELECT DISTINCT * FROM title_principals) p GROUP BY 1, 2, 3"""

APPEND_COMPLETE_RATINGS = f"""
    WITH {CATALOGUE_CTES}
    SELECT startyear AS date_key, count(*) AS fact_rows, sum(numvotes)::BIGINT AS total_votes,
           sum(averagerating)::DECIMAL(18,1) AS rating_sum
    FROM rated WHERE averagerating IS NOT NULL AND numvotes IS NOT NULL GROUP BY startyear"""

EXPORT_BULK_LOAD_FILES = r"""
    SELECT tconst, array_to_string(list_transform(
        [tconst, titletype, primarytitle, originaltitle, startyear::TEXT, endyear::TEXT, genres],
        lambda v: CASE WHEN v IS NULL THEN ''
                       WHEN regexp_full_match(v, '[^\t"\n\r]+') THEN v
                       ELSE '"' || replace(v, '"', '""') || '"' END), chr(9)) AS record
    FROM title_basics_import"""

EXTEND_DIM_DATE = f"""
    WITH {DELIVERY_CTES}
    SELECT {_YEAR}, y NOT IN ({_YEAR_RANGE} FROM title_basics_import) AS is_new
    FROM ({_YEAR_RANGE} FROM (FROM title_basics_import UNION ALL FROM good_title_basics))"""

EXTEND_DIM_ROLE = f"""
    WITH {DELIVERY_CTES}
    SELECT *, false AS is_new FROM ({BUILD_DIM_ROLE})
    UNION ALL SELECT *, true FROM ({_ROLES} FROM good_title_principals EXCEPT {BUILD_DIM_ROLE})"""

UPSERT_DIM_PERSON = f"""
    WITH {DELIVERY_CTES},
    existing AS ({BUILD_DIM_PERSON}),
    delivered AS (
        FROM (SELECT DISTINCT {_PERSON} FROM good_name_basics)
        QUALIFY count(*) OVER (PARTITION BY nconstid) = 1),
    changed AS (FROM delivered EXCEPT FROM existing)
    SELECT *, if(nconstid {_IS_PERSON}, 'updated', 'inserted') AS action FROM changed
    UNION ALL SELECT *, 'unchanged' FROM existing ANTI JOIN changed USING (nconstid)"""

MERGE_RATING_UPDATES = """
    WITH newest AS (
        SELECT tconst, averagerating, numvotes FROM rating_updates
        QUALIFY row_number() OVER (
            PARTITION BY tconst ORDER BY dumped_at DESC, update_id DESC) = 1),
    changed AS (FROM newest EXCEPT FROM ratings),
    merged AS (
        SELECT *, if(tconst IN (SELECT tconst FROM ratings), 'updated', 'inserted') AS action
        FROM changed
        UNION ALL SELECT *, 'unchanged' FROM ratings ANTI JOIN changed USING (tconst))
    SELECT tconst, startyear AS date_key, averagerating AS average_rating, numvotes AS num_votes,
           action
    FROM merged JOIN title_basics_import USING (tconst) WHERE startyear IS NOT NULL"""

BACKFILL_LATE_CREDITS = f"""
    WITH {DELIVERY_CTES}
    SELECT DISTINCT tconst, ordering, nconst,
           CASE WHEN tconst {_IS_TITLE} THEN 'person' WHEN nconst {_IS_PERSON} THEN 'title'
                ELSE 'both' END AS waited_for,
           (tconst {_IS_TITLE} OR tconst IN (SELECT tconst FROM good_title_basics)) AND
           (nconst {_IS_PERSON} OR nconst IN (SELECT nconst FROM good_name_basics)) AS recovered
    FROM title_principals
    WHERE nconst IS NOT NULL AND NOT (tconst {_IS_TITLE} AND nconst {_IS_PERSON})"""

_DELIVERIES = ("dump_lines", "next_dump_lines")


def _with_action(before_sql: str, after_sql: str, key: str) -> str:
    return f"""
        WITH earlier AS MATERIALIZED ({before_sql}), later AS MATERIALIZED ({after_sql})
        SELECT *, 'inserted' AS action FROM later ANTI JOIN earlier USING ({key})
        UNION ALL SELECT *, 'deleted' FROM earlier ANTI JOIN later USING ({key})
        UNION ALL SELECT *, 'unchanged' FROM (FROM later INTERSECT FROM earlier)
        UNION ALL SELECT *, 'updated'
        FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING ({key})"""


def _delivery_diff_sql(query: str, key: str) -> str:
    return _with_action(query, with_deliveries_applied(query, *_DELIVERIES), key)


UPSERT_DIM_TITLE = _delivery_diff_sql(BUILD_DIM_TITLE, "tconstid")

APPLY_DELIVERY_TO_FACTS = f"""
    SELECT * EXCLUDE (action), action FROM (
        SELECT 'credits' AS fact, *
        FROM ({_delivery_diff_sql(BUILD_FACT_TITLE_PRINCIPALS, "tconst, principal_ordering")})
        UNION ALL BY NAME
        SELECT 'ratings' AS fact, *
        FROM ({_delivery_diff_sql(BUILD_FACT_TITLE_RATINGS, "tconst")}))"""


def _star_at_version(version: int) -> dict[str, tuple[str, str, str]]:
    """Map each table to its query, key and control total. Years and roles are append-only."""

    def snapshot_sql(query: str) -> str:
        return with_deliveries_applied(query, *_DELIVERIES[:version])

    def cumulative_sql(query: str) -> str:
        snapshots = (
            with_deliveries_applied(query, *_DELIVERIES[:n]) for n in range(version + 1)
        )
        return " UNION ".join(f"FROM ({snapshot})" for snapshot in snapshots)

    years = f"{_YEAR_RANGE} FROM ({cumulative_sql('SELECT startyear FROM title_basics_import')})"
    roles = cumulative_sql(
        "SELECT DISTINCT [category, job, characters] AS parts FROM title_principals"
    )
    return {
        "dim_date": (years, "y", "y"),
        "dim_person": (
            snapshot_sql(BUILD_DIM_PERSON),
            "nconstid",
            "birth_year IS NOT NULL",
        ),
        "dim_role": (roles, "parts", "parts[2] IS NULL"),
        "dim_title": (
            snapshot_sql(BUILD_DIM_TITLE),
            "tconstid",
            "parent_tconst IS NOT NULL",
        ),
        "fact_title_ratings": (
            snapshot_sql(BUILD_FACT_TITLE_RATINGS),
            "tconst",
            "num_votes",
        ),
        "fact_title_principals": (
            snapshot_sql(BUILD_FACT_TITLE_PRINCIPALS),
            "tconst, principal_ordering",
            "principal_ordering",
        ),
    }


def _version_stats_sql(version: int, table: str) -> str:
    query, key, total_expr = _star_at_version(version)[table]
    prev_query = (
        _star_at_version(version - 1)[table][0]
        if version
        else f"FROM ({query}) LIMIT 0"
    )
    return f"""
        SELECT {version} AS version, '{table}' AS table_name,
               count(*) FILTER (action != 'deleted') AS row_count,
               coalesce(sum(({total_expr})::BIGINT) FILTER (action != 'deleted'), 0)::BIGINT
                   AS control_total,
               count(*) FILTER (action = 'inserted') AS inserted,
               count(*) FILTER (action = 'updated') AS updated,
               count(*) FILTER (action = 'deleted') AS deleted
        FROM ({_with_action(prev_query, query, key)})"""


REFRESH_WAREHOUSE = " UNION ALL ".join(
    _version_stats_sql(version, table)
    for version in range(3)
    for table in _star_at_version(0)
)

BUILD_BRIDGE_TABLES = " UNION ALL ".join(
    f"""SELECT '{column}' AS list_name, owner_id, item, min(item_no)::INT AS item_no,
               1 / count(*) OVER (PARTITION BY owner_id) AS weight
        FROM (SELECT {owner_key} AS owner_id, unnest({items(column)}) AS item,
                     generate_subscripts({items(column)}, 1) AS item_no FROM {table})
        WHERE item != '' AND {fk_predicate} GROUP BY owner_id, item"""
    for column, table, owner_key, fk_predicate in [
        ("genres", "title_basics_import", "tconst", "true"),
        (
            "directors",
            "crew_import",
            "tconst",
            f"owner_id {_IS_TITLE} AND item {_IS_PERSON}",
        ),
        (
            "writers",
            "crew_import",
            "tconst",
            f"owner_id {_IS_TITLE} AND item {_IS_PERSON}",
        ),
        ("primaryprofession", "name_basics_import", "nconst", "true"),
        ("knownfortitles", "name_basics_import", "nconst", f"item {_IS_TITLE}"),
    ]
)

BUILD_RATING_HISTORY = """
    WITH states AS (
        SELECT tconst, dumped_at::TIMESTAMPTZ AS valid_from, averagerating, numvotes
        FROM rating_updates
        QUALIFY row_number() OVER (PARTITION BY tconst, dumped_at ORDER BY update_id DESC) = 1
        UNION ALL BY NAME FROM ratings),
    periods AS (
        FROM states
        WHERE tconst IN (SELECT tconst FROM title_basics_import WHERE startyear IS NOT NULL)
        QUALIFY (averagerating, numvotes) IS DISTINCT FROM lag((averagerating, numvotes))
            OVER (PARTITION BY tconst ORDER BY valid_from NULLS FIRST))
    SELECT tconst, (row_number() OVER in_time)::INT AS period_no, valid_from,
           lead(valid_from) OVER in_time AS valid_to, averagerating AS average_rating,
           numvotes AS num_votes
    FROM periods WINDOW in_time AS (PARTITION BY tconst ORDER BY valid_from NULLS FIRST)"""

_CLEANED_CREDIT_COLUMNS = ", ".join(
    rf"nullif({name}, '\N') AS {name}"
    for name in ("nconst", "category", "job", "characters")
)
_CLEANED_GENRE_COLUMNS = ", ".join(
    rf"nullif(genre_{n}, '\N') AS genre_{n}" for n in (1, 2, 3)
)
_ROLE_KEY = "to_json([category, job, character_name]) AS role_key"

# The star schema as transferred between databases, with natural keys in place of surrogate keys.
_STAR_TABLE_QUERIES = {
    star.DIM_DATE: BUILD_DIM_DATE,
    star.DIM_PERSON: f"SELECT nconstid AS person_key, * FROM ({BUILD_DIM_PERSON})",
    star.DIM_ROLE: f"SELECT {_ROLE_KEY}, * FROM ({BUILD_DIM_ROLE})",
    star.DIM_TITLE: f"""
        SELECT tconstid AS title_key, * REPLACE ({_CLEANED_GENRE_COLUMNS}) FROM ({BUILD_DIM_TITLE})""",
    star.FACT_RATINGS: f"""
        SELECT tconst AS title_key, * FROM ({BUILD_FACT_TITLE_RATINGS})
        WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL""",
    star.FACT_CREDITS: f"""
        SELECT tconst AS title_key, nconst AS person_key, {_ROLE_KEY}, principal_ordering
        FROM ({BUILD_FACT_TITLE_PRINCIPALS})""",
}


def _column_stats_sql(table: str, column: str, sql_type: str) -> str:
    expr = (
        {"string": 'length("{}")', "boolean": '"{}"::INT'}
        .get(sql_type, '"{}"')
        .format(column)
    )
    total_expr = "NULL" if sql_type == "bigint" else f"coalesce(sum({expr}), 0)"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count("{column}") AS null_count,
               count(DISTINCT "{column}") AS distinct_values, {total_expr}::DECIMAL(28,1) AS total
        FROM {table}"""


STAR_COLUMN_FIGURES = (
    f"WITH title_principals AS (SELECT * REPLACE ({_CLEANED_CREDIT_COLUMNS}) FROM main.title_principals), "
    + ", ".join(
        f"{table.name} AS ({query})" for table, query in _STAR_TABLE_QUERIES.items()
    )
    + " UNION ALL ".join(
        _column_stats_sql(table.name, *column)
        for table in star.TABLES
        for column in table.types.items()
    )
)
