"""Plain SQL equivalents of the reports, using their default parameters."""

from starlens.sources.sql import CATALOGUE_CTES, DELIVERY_CTES, rounded_mean_sql

_MEAN = rounded_mean_sql("averagerating")

_TITLE_LIST_COLUMNS = """tconst, primarytitle AS primary_title, averagerating AS average_rating,
             numvotes AS num_votes"""

_TTEST_COLUMNS = (
    "n_a, n_b, mean_a, mean_b, t_statistic, df, p_value, p_value < 0.05 AS significant"
)

_BOX_PLOT_CTES = """
    boxed AS (FROM movies WHERE numvotes > 5000 AND averagerating IS NOT NULL
                            AND genre IS NOT NULL),
    quartiles AS (
        SELECT genre, quantile_cont(averagerating::DECIMAL(18,6), [0.25, 0.5, 0.75]) AS q
        FROM boxed GROUP BY genre),
    fenced AS (
        SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
        FROM boxed JOIN quartiles USING (genre))"""

_WORKS = """
    works AS (
        SELECT DISTINCT nconst, category, tconst, primarytitle, averagerating, numvotes
        FROM credits JOIN rated USING (tconst)
        WHERE category IS NOT NULL AND numvotes > 5000 AND averagerating IS NOT NULL)"""


def _group_stats_sql(samples_sql: str, group_columns: str = "") -> str:
    """Build SQL for the count, mean and variance of `x` in two samples, split by `in_a`."""
    aggregates = ", ".join(
        f"""count(x) FILTER ({condition}) AS n_{suffix}, avg(x) FILTER ({condition}) AS mean_{suffix},
            var_samp(x) FILTER ({condition}) * (count(DISTINCT x) FILTER ({condition}) > 1)::INT
                AS var_{suffix}"""
        for suffix, condition in (("a", "in_a"), ("b", "NOT in_a"))
    )
    return f"SELECT {group_columns} {aggregates} FROM ({samples_sql}) GROUP BY ALL"


def _ttest_cte(stats_sql: str) -> str:
    """Build the `tested` CTE, computing p-values with the incomplete beta power series."""
    return f"""
    WITH {CATALOGUE_CTES},
    sides AS ({stats_sql}),
    statistic AS (
        SELECT *, (mean_a - mean_b) / nullif(sqrt(var_a / n_a + var_b / n_b), 0) AS t_statistic,
               if(t_statistic IS NULL, NULL, least(n_a, n_b) - 1) AS df,
               abs(t_statistic) < 3 AS central,
               greatest(if(central, t_statistic ^ 2, df) / (df + t_statistic ^ 2), 1e-300) AS z,
               if(central, 0.5, df / 2) AS a, if(central, df / 2, 0.5) AS b
        FROM sides),
    tested AS (
        SELECT *, list_sum(list_transform(
                      range(2000 + if(central, 0, least(40 / -ln(z), 1e7))::BIGINT), lambda k: exp(
                          (a + k) * ln(z) + b * ln(1 - z) + lgamma(a + b + k) - lgamma(b)
                          - lgamma(a + 1 + k)))) AS series,
               if(central, 1 - series, series) AS both_tails,
               if(both_tails < 1e-300, 0, both_tails) AS p_value
        FROM statistic)"""


def _single_ttest_sql(samples_sql: str) -> str:
    return f"{_ttest_cte(_group_stats_sql(samples_sql))} SELECT {_TTEST_COLUMNS} FROM tested"


def _leaderboard_sql(condition: str) -> str:
    return f"""
    WITH {CATALOGUE_CTES}
    SELECT primaryname AS primary_name, count(DISTINCT tconst) AS number_of_titles,
           {_MEAN} AS average_ratings_of_titles
    FROM credits JOIN rated USING (tconst) JOIN name_basics_import USING (nconst)
    WHERE numvotes > 5000 AND {condition}
    GROUP BY primaryname HAVING count(DISTINCT tconst) >= 5"""


TOP_RATED_TITLES = f"""
    WITH {CATALOGUE_CTES}
    SELECT row_number() OVER (ORDER BY averagerating DESC NULLS FIRST, tconst)::INT AS place,
           {_TITLE_LIST_COLUMNS}
    FROM movies WHERE startyear = 2019 AND numvotes > 5000 QUALIFY place <= 15"""

TOP_TITLES_EVERY_SLICE = f"""
    WITH {CATALOGUE_CTES}
    SELECT titletype AS title_type, startyear AS start_year, row_number() OVER (
               PARTITION BY titletype, startyear ORDER BY averagerating DESC, tconst)::INT AS place,
           {_TITLE_LIST_COLUMNS}
    FROM rated WHERE titletype IS NOT NULL AND averagerating IS NOT NULL AND numvotes > 5000
    QUALIFY place <= 15"""

TITLE_TYPE_ROLLUP = f"""
    WITH {CATALOGUE_CTES}
    SELECT (grouping(broad_type) + grouping(titletype))::INT AS rollup_level, broad_type,
           titletype AS title_type, count(*) AS number_of_titles
    FROM titles GROUP BY ROLLUP (broad_type, titletype)"""

TITLE_HIERARCHY_CHART = f"""
    WITH {CATALOGUE_CTES}, typed AS (FROM titles WHERE titletype IS NOT NULL)
    SELECT 0 AS depth, 'All Titles' AS label, NULL::TEXT AS parent_label,
           count(*) AS number_of_titles, NULL::DOUBLE AS share_of_parent
    FROM typed HAVING count(*) > 0
    UNION ALL SELECT 1, broad_type, 'All Titles', count(*), count(*) / sum(count(*)) OVER ()
    FROM typed GROUP BY broad_type
    UNION ALL SELECT 2, titletype, broad_type, count(*),
                     count(*) / sum(count(*)) OVER (PARTITION BY broad_type)
    FROM typed GROUP BY broad_type, titletype"""

TELEVISION_VS_FILM = f"""
    WITH {CATALOGUE_CTES}
    SELECT broad_type, count(*) AS number_of_titles, {_MEAN} AS overall_average_rating
    FROM rated WHERE numvotes > 5000 AND broad_type != 'Other' GROUP BY broad_type"""

VOTE_THRESHOLD_SWEEP = f"""
    WITH {CATALOGUE_CTES},
    grid AS (SELECT range::INT AS min_votes, unnest(['Television', 'Film']) AS broad_type
             FROM range(0, 50001, 500))
    SELECT min_votes, grid.broad_type, count(tconst) AS number_of_titles,
           {_MEAN} AS overall_average_rating
    FROM grid LEFT JOIN rated ON rated.broad_type = grid.broad_type AND numvotes > min_votes
    GROUP BY 1, 2"""

FILMS_PER_DECADE = f"""
    WITH {CATALOGUE_CTES}
    SELECT "decade", count(*) AS number_of_films FROM movies
    WHERE numvotes > 5000 AND averagerating > 6.0 AND averagerating < 10.0 GROUP BY 1"""

RATINGS_CUBE = f"""
    WITH {CATALOGUE_CTES}
    SELECT grouping("decade", titletype, genre)::INT AS rolled_up, "decade",
           titletype AS title_type, genre, count(*) AS titles,
           coalesce(sum(numvotes), 0)::BIGINT AS total_votes, {_MEAN} AS mean_rating
    FROM rated GROUP BY CUBE ("decade", titletype, genre) HAVING count(*) > 0"""

PRINCIPAL_LEADERBOARD = _leaderboard_sql("true")

ROLE_LEADERBOARD = _leaderboard_sql("category = 'director'")

DUMPS_TO_LEADERBOARD = f"""
    WITH {DELIVERY_CTES},
    t AS (FROM (SELECT DISTINCT * FROM good_title_basics)
          QUALIFY count(*) OVER (PARTITION BY tconst) = 1),
    r AS (FROM (SELECT DISTINCT * FROM good_ratings)
          QUALIFY count(*) OVER (PARTITION BY tconst) = 1),
    n AS (FROM (SELECT DISTINCT * FROM good_name_basics)
          QUALIFY count(*) OVER (PARTITION BY nconst) = 1),
    p AS (FROM (SELECT DISTINCT * FROM good_title_principals)
          QUALIFY count(*) OVER (PARTITION BY tconst, ordering) = 1)
    SELECT primaryname AS primary_name, count(DISTINCT tconst) AS number_of_titles,
           {rounded_mean_sql("average_rating")} AS average_ratings_of_titles
    FROM p JOIN n USING (nconst) JOIN t USING (tconst) JOIN r USING (tconst)
    WHERE startyear IS NOT NULL AND num_votes > 5000
    GROUP BY primaryname HAVING count(DISTINCT tconst) >= 5"""

LEADERBOARD_NAMESAKES = f"""
    WITH {CATALOGUE_CTES}
    SELECT primaryname AS primary_name, count(DISTINCT nconst) AS people,
           count(DISTINCT tconst) AS number_of_titles, max(own) AS most_by_one_person
    FROM (SELECT primaryname, nconst, tconst, count(DISTINCT tconst) OVER (PARTITION BY nconst) own
          FROM credits JOIN rated USING (tconst) JOIN name_basics_import USING (nconst)
          WHERE numvotes > 5000)
    GROUP BY primaryname HAVING people > 1 AND number_of_titles >= 5"""

LEADERBOARD_EVERY_ROLE = f"""
    WITH {CATALOGUE_CTES}, {_WORKS},
    careers AS (SELECT category, nconst, count(*) AS number_of_titles, {_MEAN} AS mean_rating
                FROM works GROUP BY category, nconst HAVING count(*) >= 5)
    SELECT category, row_number() OVER (
               PARTITION BY category ORDER BY number_of_titles DESC, mean_rating DESC, nconst
           )::INT AS place, nconst, primaryname AS primary_name, number_of_titles, mean_rating
    FROM careers JOIN name_basics_import USING (nconst) QUALIFY place <= 15"""

PERSON_WORKS = f"""
    WITH {CATALOGUE_CTES}
    SELECT tconst, ordering, primarytitle AS primary_title, averagerating AS average_rating,
           numvotes AS num_votes
    FROM credits JOIN rated USING (tconst) JOIN name_basics_import USING (nconst)
    WHERE category = 'director' AND primaryname = 'Ilvane Dorrowick'"""

BEST_WORKS_EVERY_PERSON = f"""
    WITH {CATALOGUE_CTES}, {_WORKS}
    SELECT nconst, category, row_number() OVER (
               PARTITION BY nconst, category ORDER BY averagerating DESC, tconst)::INT AS place,
           {_TITLE_LIST_COLUMNS}
    FROM works QUALIFY place <= 15"""

DIRECTOR_ACTOR_PAIRS = f"""
    WITH {CATALOGUE_CTES},
    shared AS (
        SELECT DISTINCT tconst, d.nconst AS director_id, p.nconst AS performer_id
        FROM credits d JOIN credits p USING (tconst)
        WHERE d.category = 'director' AND p.category IN ('actor', 'actress')
          AND d.nconst != p.nconst)
    SELECT director_id, performer_id, count(*) AS shared_titles, {_MEAN} AS mean_rating
    FROM shared JOIN rated USING (tconst) GROUP BY 1, 2 HAVING count(*) >= 5"""

SERIES_SEASON_RATINGS = f"""
    WITH {CATALOGUE_CTES}
    SELECT season_number, count(*) AS number_of_episodes, {_MEAN} AS season_rating
    FROM rated JOIN episode USING (tconst)
    WHERE season_number IS NOT NULL
      AND parent_tconst IN (SELECT tconst FROM titles WHERE primarytitle = 'The Velmoran Tides')
    GROUP BY season_number"""

SEASON_TRENDS_EVERY_SERIES = f"""
    WITH {CATALOGUE_CTES},
    seasons AS (
        SELECT parent_tconst, season_number, parent.primarytitle AS series_title,
               count(*) AS number_of_episodes, {_MEAN} AS season_rating
        FROM rated JOIN episode USING (tconst) JOIN titles parent ON parent.tconst = parent_tconst
        WHERE season_number IS NOT NULL GROUP BY 1, 2, 3)
    SELECT *, (season_rating::DECIMAL(9,2) - lag(season_rating::DECIMAL(9,2)) OVER (
                   PARTITION BY parent_tconst ORDER BY season_number))::DOUBLE AS rating_change
    FROM seasons"""

GENRE_RATING_ROWS = f"""
    WITH {CATALOGUE_CTES}
    SELECT genre, averagerating AS rating, numvotes AS votes
    FROM movies WHERE numvotes > 5000 AND genre IS NOT NULL"""

GENRE_BOX_SUMMARY = f"""
    WITH {CATALOGUE_CTES}, {_BOX_PLOT_CTES}
    SELECT genre, count(*) AS movies, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median,
           q[3]::DOUBLE AS q3,
           (min(averagerating) FILTER (averagerating >= low))::DOUBLE AS whisker_low,
           (max(averagerating) FILTER (averagerating <= high))::DOUBLE AS whisker_high,
           count(*) FILTER (averagerating NOT BETWEEN low AND high) AS outliers
    FROM fenced GROUP BY genre, q"""

GENRE_RATING_OUTLIERS = f"""
    WITH {CATALOGUE_CTES}, {_BOX_PLOT_CTES}
    SELECT tconst, primarytitle AS primary_title, genre, averagerating AS rating,
           if(averagerating < low, 'low', 'high') AS side,
           if(averagerating < low, low, high)::DOUBLE AS fence
    FROM fenced WHERE averagerating NOT BETWEEN low AND high"""

BEST_GENRE_PER_LANGUAGE = f"""
    WITH {CATALOGUE_CTES},
    scored AS (
        SELECT title_language, genre, count(*) AS movies, {_MEAN} AS mean_rating
        FROM movies JOIN original_languages USING (tconst)
        WHERE numvotes > 5000 AND title_language IS NOT NULL AND genre IS NOT NULL
          AND averagerating IS NOT NULL
        GROUP BY 1, 2)
    SELECT * FROM scored
    QUALIFY mean_rating = max(mean_rating) OVER (PARTITION BY title_language)"""

GENRE_TRENDS = f"""
    WITH {CATALOGUE_CTES},
    tagged AS (
        SELECT DISTINCT * FROM (
            SELECT tconst, startyear, averagerating, unnest(genre_list[1:3]) AS genre FROM movies)
        WHERE averagerating IS NOT NULL AND genre != ''),
    years AS (SELECT generate_series(min(startyear), max(startyear)) FROM titles),
    grid AS (SELECT genre, unnest((FROM years))::INT AS y FROM (SELECT DISTINCT genre FROM tagged))
    SELECT grid.genre, y AS "year", count(*) FILTER (startyear = y) AS movies,
           count(tconst) AS movies_5y, {_MEAN} AS mean_rating_5y
    FROM grid LEFT JOIN tagged ON tagged.genre = grid.genre AND startyear BETWEEN y - 4 AND y
    GROUP BY 1, 2"""

REGIONAL_CATALOGUE = f"""
    WITH {CATALOGUE_CTES},
    named AS (
        SELECT region, tconst, count(*) FILTER (title != primarytitle) > 0 AS renamed
        FROM akas JOIN titles ON title_id = tconst WHERE region IS NOT NULL GROUP BY 1, 2)
    SELECT region, count(*) AS titles, count(*) FILTER (renamed) AS renamed_titles,
           count(averagerating) AS rated_titles, {_MEAN} AS mean_rating
    FROM named LEFT JOIN rated USING (tconst) GROUP BY region"""

TTEST_ADULT_RATINGS = _single_ttest_sql(
    "SELECT NOT isadult AS in_a, averagerating AS x FROM movies"
)

TTEST_CENTURY_RATINGS = _single_ttest_sql("""
    SELECT startyear < 1900 AS in_a, averagerating AS x
    FROM movies WHERE startyear BETWEEN 1800 AND 1999""")

TTEST_ACTION_COMEDY_VOTES = _single_ttest_sql("""
    SELECT genre = 'Action' AS in_a, numvotes AS x
    FROM movies WHERE genre IN ('Action', 'Comedy')""")

TTEST_SERIES_LIFESPAN = _single_ttest_sql(
    """
    SELECT "decade" = 1990 AS in_a, endyear::BIGINT - startyear AS x FROM titles
    WHERE titletype = 'tvSeries' AND endyear >= startyear AND "decade" IN (1990, 2010)"""
)

TTEST_PARENT_VOTES = _single_ttest_sql("""
    SELECT tconst IN (SELECT tconst FROM episode) AS in_a, numvotes AS x FROM rated""")

_GENRE_PAIR_SAMPLES = """
    WITH voted AS (FROM movies WHERE numvotes IS NOT NULL)
    SELECT least(genre, other) AS genre_a, greatest(genre, other) AS genre_b,
           genre < other AS in_a, numvotes AS x
    FROM voted JOIN (SELECT DISTINCT genre AS other FROM voted) ON genre != other"""

TTEST_ALL_GENRE_PAIRS = f"""
    {_ttest_cte(_group_stats_sql(_GENRE_PAIR_SAMPLES, "genre_a, genre_b,"))}
    SELECT genre_a, genre_b, {_TTEST_COLUMNS} FROM tested"""

_DECADE_SAMPLES = """
    SELECT "decade", true AS in_a, averagerating AS x FROM movies
    UNION ALL SELECT "decade" + 10, false, averagerating FROM movies"""

TTEST_DECADE_TAILS = f"""
    {_ttest_cte(_group_stats_sql(_DECADE_SAMPLES, '"decade",'))},
    tails AS (
        SELECT * REPLACE (CASE WHEN tail = 'two-tailed' THEN both_tails
                               WHEN (tail = 'left') = (t_statistic < 0) THEN both_tails / 2
                               ELSE 1 - both_tails / 2 END AS p_value)
        FROM tested, unnest(['left', 'right', 'two-tailed']) AS hypotheses(tail))
    SELECT "decade", tail, n_a, n_b, t_statistic, df, if(p_value < 1e-300, 0, p_value) AS p_value,
           p_value < 0.05 AS significant
    FROM tails WHERE n_a > 0 AND n_b > 0"""

_DIRECTOR_GROUP_STATS = """
    WITH tenths AS (
        SELECT tconst, (averagerating * 10)::HUGEINT AS x FROM movies WHERE x IS NOT NULL),
    sums AS (
        SELECT nconst, count(*) AS n_a, sum(x) AS s_a, sum(x * x) AS q_a,
               (SELECT count(*) FROM tenths) - count(*) AS n_b,
               (SELECT sum(x) FROM tenths) - sum(x) AS s_b,
               (SELECT sum(x * x) FROM tenths) - sum(x * x) AS q_b
        FROM (SELECT DISTINCT nconst, tconst FROM credits WHERE category = 'director')
        JOIN tenths USING (tconst) GROUP BY nconst HAVING count(*) >= 5)
    SELECT nconst, n_a, n_b, s_a / n_a / 10 AS mean_a, s_b / nullif(n_b, 0) / 10 AS mean_b,
           (n_a * q_a - s_a * s_a) / (100 * n_a * (n_a - 1)) AS var_a,
           (n_b * q_b - s_b * s_b) / nullif(100 * n_b * (n_b - 1), 0) AS var_b
    FROM sums"""

TTEST_DIRECTOR_IMPACT = f"""
    {_ttest_cte(_DIRECTOR_GROUP_STATS)}
    SELECT nconst, {_TTEST_COLUMNS} FROM tested"""

PUBLISH_REPORT_SET = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count,
               {"bool_or(significant)" if name.startswith("ttest") else "NULL::BOOLEAN"}
                   AS significant
        FROM ({statement})""" for name, statement in {}.items()
)

SIMILAR_MOVIES = f"""
    WITH {CATALOGUE_CTES},
    casts AS (
        SELECT tconst, nconst, count(*) OVER (PARTITION BY tconst) AS people
        FROM credits JOIN titles USING (tconst) WHERE titletype = 'movie' GROUP BY tconst, nconst),
    pairs AS (
        SELECT a.tconst, b.tconst AS similar_tconst, count(*) AS shared_people,
               count(*) / (a.people + b.people - count(*)) AS similarity
        FROM casts a JOIN casts b USING (nconst) WHERE a.tconst != b.tconst
        GROUP BY a.tconst, b.tconst, a.people, b.people HAVING count(*) >= 2)
    SELECT tconst,
           row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, similar_tconst)::INT
               AS place,
           similar_tconst, shared_people, similarity
    FROM pairs QUALIFY place <= 15"""

LAY_OUT_STAR_FOR_LOOKUPS = f"""
    WITH {CATALOGUE_CTES}
    SELECT 'person' AS lookup, tconst, ordering AS principal_ordering, nconst,
           NULL::INT AS num_votes
    FROM credits JOIN name_basics_import USING (nconst) WHERE primaryname = 'Ilvane Dorrowick'
    UNION ALL SELECT 'votes', tconst, NULL, NULL, numvotes FROM rated WHERE numvotes > 5000
    UNION ALL SELECT 'type', tconst, NULL, NULL, NULL FROM titles WHERE titletype = 'movie'"""
