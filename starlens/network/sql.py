"""Reference SQL for the graph analyses, using recursive CTEs that advance one hop at a time."""

from starlens.sources.sql import CATALOGUE_CTES

_EDGES = "edges AS MATERIALIZED (SELECT DISTINCT nconst, tconst FROM credits)"

COLLABORATION_COMPONENTS = f"""
    WITH RECURSIVE {CATALOGUE_CTES}, {_EDGES},
    labels(nconst, label) USING KEY (nconst) AS (
        SELECT DISTINCT nconst, nconst FROM edges
        UNION ALL
        SELECT edges.nconst, min(offer)
        FROM (SELECT tconst, min(label) AS offer FROM labels JOIN edges USING (nconst) GROUP BY 1)
        JOIN edges USING (tconst) JOIN recurring.labels known ON known.nconst = edges.nconst
        WHERE offer < known.label GROUP BY 1)
    SELECT nconst, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
    FROM labels"""

COLLABORATION_DISTANCE = f"""
    WITH RECURSIVE {CATALOGUE_CTES}, {_EDGES},
    reached(nconst, distance) USING KEY (nconst) AS (
        SELECT nconst, 0 FROM name_basics_import WHERE primaryname = 'Ilvane Dorrowick'
        UNION ALL
        SELECT DISTINCT nconst, distance + 1
        FROM (SELECT DISTINCT tconst, distance FROM reached JOIN edges USING (nconst))
        JOIN edges USING (tconst) WHERE nconst NOT IN (SELECT nconst FROM recurring.reached))
    SELECT * FROM reached"""

PERSON_INFLUENCE_RANK = f"""
    WITH RECURSIVE {CATALOGUE_CTES}, {_EDGES},
    arcs AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY node) AS degree, count(DISTINCT node) OVER () AS n
        FROM (SELECT 'p' || nconst AS node, 't' || tconst AS neighbour FROM edges
              UNION ALL SELECT 't' || tconst, 'p' || nconst FROM edges)),
    scores(iteration, node, titles, score) AS (
        SELECT DISTINCT 0, node, degree, 1 / n FROM arcs
        UNION ALL
        SELECT iteration + 1, neighbour, count(*), 0.15 / n + 0.85 * sum(score / degree)
        FROM scores JOIN arcs USING (node) WHERE iteration < 20 GROUP BY iteration, neighbour, n)
    SELECT node[2:] AS nconst, titles, score FROM scores WHERE iteration = 20 AND node[1] = 'p'"""

# Brent's cycle detection: save the node reached after 1, 2, 4, ... hops. Revisiting the saved node
# indicates a cycle.
TITLE_ROOT_PARENTS = """
    WITH RECURSIVE walk(tconst, ancestor, depth, mark) AS (
        SELECT tconst, parent_tconst, 1, tconst FROM episode
        UNION ALL
        SELECT walk.tconst, parent_tconst, depth + 1, if(bit_count(depth) = 1, ancestor, mark)
        FROM walk JOIN episode ON episode.tconst = ancestor WHERE ancestor != mark),
    roots AS (FROM walk WHERE ancestor NOT IN (SELECT tconst FROM episode))
    SELECT tconst, ancestor AS root_tconst, depth,
           if(depth IS NULL, NULL, ancestor IN (SELECT tconst FROM title_basics_import))
               AS root_known,
           depth IS NULL AS loops
    FROM episode LEFT JOIN roots USING (tconst)"""
