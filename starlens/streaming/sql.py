"""Reference SQL for each stream's final result, computed in batch over the full tables."""

from starlens.sources.sql import CATALOGUE_CTES, DELIVERY_CTES, rounded_mean_sql

_LATEST_UPDATES_CTE = """
    newest AS (
        SELECT *, first_value(numvotes) OVER (
            PARTITION BY tconst ORDER BY dumped_at, update_id) AS first_votes
        FROM rating_updates
        QUALIFY row_number() OVER (
            PARTITION BY tconst ORDER BY dumped_at DESC, update_id DESC) = 1)"""

STREAM_DUMP_INGEST = f"""
    WITH {DELIVERY_CTES}
    SELECT dataset, count(s.line_id) AS data_lines,
           count(s.line_id) - count(g.line_id) AS rejected_lines,
           count(DISTINCT (key_id, key_ordering)) FILTER (key_id IS NOT NULL) AS stored_rows,
           count(g.line_id) - stored_rows AS skipped_lines
    FROM layouts LEFT JOIN split_lines s USING (dataset)
    LEFT JOIN (SELECT line_id, key_id, key_ordering FROM good_lines) g ON g.line_id = s.line_id
    GROUP BY dataset"""

STREAM_CREDIT_FACTS = f"""
    WITH {CATALOGUE_CTES}
    SELECT category, count(DISTINCT [job, characters]) AS roles, count(person) AS fact_rows,
           count(DISTINCT person) AS people
    FROM (SELECT DISTINCT * FROM title_principals)
    LEFT JOIN (SELECT tconst, ordering, nconst AS person FROM credits) USING (tconst, ordering)
    GROUP BY category"""

STREAM_LATEST_RATINGS = f"""
    WITH {_LATEST_UPDATES_CTE}
    SELECT tconst, update_id, averagerating AS average_rating, numvotes AS num_votes,
           numvotes::BIGINT - first_votes AS vote_gain
    FROM newest"""

STREAM_DAILY_RATING_UPDATES = f"""
    SELECT make_timestamp(epoch_us(dumped_at))::DATE AS dump_day, titletype AS title_type,
           count(*) AS updates,
           count(*) FILTER (epoch_us(received_at) - epoch_us(dumped_at) > 86400000000)
               AS late_updates,
           {rounded_mean_sql("averagerating")} AS mean_rating
    FROM (SELECT DISTINCT * FROM rating_updates) JOIN title_basics_import USING (tconst)
    GROUP BY 1, 2"""

STREAM_TELEVISION_VS_FILM = f"""
    WITH {CATALOGUE_CTES}, {_LATEST_UPDATES_CTE},
    measures AS (
        SELECT tconst, averagerating, numvotes FROM newest
        UNION ALL SELECT * FROM ratings ANTI JOIN newest USING (tconst))
    SELECT broad_type, count(*) AS number_of_titles,
           {rounded_mean_sql("averagerating")} AS overall_average_rating
    FROM measures JOIN titles USING (tconst)
    WHERE startyear IS NOT NULL AND numvotes > 5000 AND broad_type != 'Other' GROUP BY broad_type"""
