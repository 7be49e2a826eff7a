"""DuckDB reference queries for the tree reports, run against views named after the tables."""

# ``paths`` pairs each activity with every ancestor once, stopping at a top node or after one cycle.
# ``calls`` adds each request's name/code lookup status and, for a unique match, the ``target`` id.
TREE_CTES = """
WITH RECURSIVE paths AS (
    SELECT m_id AS descendant_id, m_id AS ancestor_id, 0 AS distance, mer_parent AS next_node,
           [m_id] AS seen
    FROM activities
    UNION ALL
    SELECT descendant_id, m_id, distance + 1, mer_parent, list_append(seen, m_id)
    FROM paths JOIN activities ON mer_node = next_node WHERE NOT list_contains(seen, m_id)
), tops AS (
    SELECT descendant_id AS m_id, ancestor_id AS last_id, distance, next_node, seen,
           a.m_id AS loop_entry
    FROM paths LEFT JOIN activities a ON mer_node = next_node
    QUALIFY row_number() OVER (PARTITION BY descendant_id ORDER BY distance DESC) = 1
), nodes AS (
    SELECT *, (SELECT count(*) FROM activities WHERE mer_parent = a.mer_node) AS child_count,
           (SELECT coalesce(sum(fin), 0) FROM activities WHERE mer_parent = a.mer_node)
               AS children_sum,
           (SELECT coalesce(sum(fin), 0) FROM activities
            WHERE mer_parent = a.mer_parent AND m_id <> a.m_id) AS sibling_sum
    FROM activities a
), link_counts AS (
    SELECT m_id, count(mtu_id) AS link_count
    FROM activities LEFT JOIN activity_members ON mer_id = m_id GROUP BY ALL
), ceilings AS (
    SELECT descendant_id AS m_id, ancestor_id AS fixed_id, fin AS fixed_fin, distance
    FROM paths JOIN activities a ON a.m_id = ancestor_id WHERE type_fin = 1
    QUALIFY row_number() OVER (PARTITION BY descendant_id ORDER BY distance) = 1
), caps AS (
    SELECT m_id, distance, fixed_fin - if(distance = 1, sibling_sum, 0) AS cap
    FROM nodes LEFT JOIN ceilings USING (m_id)
), calls AS (
    SELECT r.*, CASE WHEN found = 1 THEN 'ok' WHEN found > 1 THEN 'ambiguous'
                     ELSE 'not_found' END AS status,
           if(found = 1, id, NULL) AS target,
           coalesce(users, 0) AS users, if(users = 1, person_id, NULL) AS person_id
    FROM activity_requests r
    LEFT JOIN (SELECT mer_name, mer_code, count(*) AS found, min(m_id) AS id
               FROM activities GROUP BY ALL) USING (mer_name, mer_code)
    LEFT JOIN (SELECT user_name, count(*) AS users, min(person_id) AS person_id
               FROM persons GROUP BY ALL) USING (user_name)
), lookups AS (FROM calls WHERE kind = 'lookup')"""

TREE_LOOKUP = f"""{TREE_CTES}
SELECT request_id, status, status <> 'not_found' AS node_exists, target AS m_id,
       p.m_id AS parent_id, if(status = 'not_found', false, child_count = 0) AS is_leaf
FROM lookups LEFT JOIN nodes n ON n.m_id = target
LEFT JOIN activities p ON p.mer_node = n.mer_parent
"""

TREE_NODE_COUNTS = f"""{TREE_CTES}
SELECT request_id, status, if(status = 'not_found', 0, child_count) AS child_count,
       if(status = 'not_found', 0, link_count) AS member_count
FROM lookups LEFT JOIN nodes ON m_id = target LEFT JOIN link_counts USING (m_id)
"""

TREE_HAS_MEMBER = f"""{TREE_CTES}, judged AS (
    SELECT request_id, target, person_id,
           CASE WHEN status = 'ambiguous' OR users > 1 THEN 'ambiguous'
                WHEN users = 0 THEN 'unknown_user' ELSE status END AS status
    FROM lookups
)
SELECT request_id, status, CASE WHEN status IN ('ok', 'not_found') THEN
       EXISTS (FROM activity_members WHERE mer_id = target AND usr_id = person_id) END AS is_member
FROM judged
"""

BUDGET_FAMILY_SUMS = f"""{TREE_CTES}
SELECT request_id, status, if(status = 'not_found', 0, sibling_sum) AS sibling_sum,
       if(status = 'not_found', 0, children_sum) AS children_sum,
       if(status = 'ambiguous', NULL, coalesce(p.fin, 0)) AS parent_fin
FROM lookups LEFT JOIN nodes n ON n.m_id = target
LEFT JOIN activities p ON p.mer_node = n.mer_parent
"""

BUDGET_ALLOWED_AMOUNT = f"""{TREE_CTES}
SELECT request_id, status,
       CASE WHEN status <> 'ok' THEN NULL WHEN distance IS NULL THEN 'none'
            WHEN distance = 0 THEN 'own' WHEN distance = 1 THEN 'parent'
            ELSE 'ancestor' END AS cap_rule,
       CASE WHEN status = 'ok' THEN if(fin > cap, cap, fin) END AS allowed
FROM lookups LEFT JOIN caps ON m_id = target
"""

CLAMP_YEARS = f"""{TREE_CTES}, spans AS (
    SELECT c.m_id, p.year_start AS earliest, p.year_stop AS latest
    FROM activities c JOIN activities p ON p.mer_node = c.mer_parent
    WHERE p.year_start IS NOT NULL AND p.year_stop IS NOT NULL
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN if(year_start BETWEEN earliest AND latest,
            year_start, coalesce(earliest, year_start)) END AS year_start,
       CASE WHEN status = 'ok' THEN if(year_stop BETWEEN earliest AND latest,
            year_stop, coalesce(latest, year_stop)) END AS year_stop
FROM lookups LEFT JOIN spans ON m_id = target
"""

TREE_SUBTREE = f"""{TREE_CTES}
SELECT request_id, m_id, a.mer_code, distance + 1 AS tree_level
FROM lookups JOIN paths ON ancestor_id = target JOIN activities a ON m_id = descendant_id
"""

TREE_LEVEL_NODES = f"""{TREE_CTES}
SELECT request_id, m_id, a.mer_code, a.fin
FROM lookups JOIN paths ON ancestor_id = target JOIN activities a ON m_id = descendant_id
WHERE distance = 2
"""

TREE_HEIGHT = f"""{TREE_CTES}
SELECT m_id, if(loop_entry = m_id, NULL, max(p.distance) + 1) AS height,
       if(loop_entry = m_id, NULL, count(*)) AS subtree_size
FROM tops JOIN paths p ON ancestor_id = m_id GROUP BY m_id, loop_entry
"""

TREE_ORPHANS_AND_CYCLES = f"""{TREE_CTES}
SELECT m_id, CASE WHEN next_node IS NULL THEN 'rooted' WHEN loop_entry IS NULL THEN 'orphaned'
                  WHEN loop_entry = m_id THEN 'on_loop' ELSE 'below_loop' END AS state,
       coalesce(list_min(seen[list_position(seen, loop_entry):]), last_id) AS top_id,
       if(loop_entry IS NULL, distance + 1, NULL) AS tree_level
FROM tops
"""

TREE_CLOSURE = f"{TREE_CTES} SELECT ancestor_id, descendant_id, distance FROM paths"

TREE_AUDIT = f"""{TREE_CTES}
SELECT m_id, 'over_ceiling' AS breach
FROM nodes WHERE type_fin = 1 AND child_count > 0 AND children_sum > fin
UNION ALL SELECT m_id, 'derived_root' FROM nodes WHERE mer_parent IS NULL AND type_fin = 0
UNION ALL SELECT m_id, 'only_child' FROM nodes WHERE child_count = 1
UNION ALL SELECT m_id, 'member_on_inner'
FROM nodes JOIN link_counts USING (m_id) WHERE child_count > 0 AND link_count > 0
UNION ALL SELECT c.m_id, 'years_outside'
FROM activities c JOIN activities p ON p.mer_node = c.mer_parent
WHERE c.year_start NOT BETWEEN p.year_start AND p.year_stop
   OR c.year_stop NOT BETWEEN p.year_start AND p.year_stop
"""

BUDGET_FIXED_ANCESTOR = f"""{TREE_CTES}
SELECT m_id, fixed_id, fixed_fin, distance FROM activities LEFT JOIN ceilings USING (m_id)
"""

BUDGET_HEADROOM = f"""{TREE_CTES}, walks AS (
    SELECT descendant_id, ancestor_id, distance, type_fin,
           sum(coalesce(fin, 0) - children_sum) OVER (PARTITION BY descendant_id ORDER BY distance)
               AS slack
    FROM paths JOIN nodes ON m_id = ancestor_id WHERE distance > 0
)
SELECT m_id, arg_min(ancestor_id, distance) AS ceiling_id, arg_min(slack, distance) AS headroom
FROM activities LEFT JOIN walks w ON descendant_id = m_id AND w.type_fin = 1 GROUP BY ALL
"""

BUDGET_ROLLUP = f"""{TREE_CTES}, kinds AS (
    SELECT *, (type_fin = 0 AND child_count > 0 AND loop_entry IS DISTINCT FROM m_id) IS TRUE
              AS is_summed
    FROM nodes JOIN tops USING (m_id)
), flows AS (
    SELECT m_id, mer_parent, fin FROM kinds WHERE NOT is_summed
    UNION ALL
    SELECT k.m_id, k.mer_parent, coalesce(f.fin, 0)
    FROM flows f JOIN kinds k ON k.mer_node = f.mer_parent AND is_summed
)
SELECT m_id, a.fin, sum(f.fin) AS rolled_fin, rolled_fin - a.fin AS drift
FROM activities a JOIN flows f USING (m_id) GROUP BY m_id, a.fin
"""

MEMBER_BUDGET_BY_YEAR = f"""{TREE_CTES}, shares AS (
    SELECT m_id, fin, usr_id, unnest(generate_series(year_start, year_stop))::INT AS budget_year
    FROM nodes JOIN (SELECT DISTINCT mer_id, usr_id FROM activity_members) ON mer_id = m_id
    WHERE child_count = 0 AND fin IS NOT NULL AND usr_id IS NOT NULL
)
SELECT usr_id, budget_year, count(*) AS leaf_count, sum(fin / parts) AS budget
FROM (SELECT *, count(*) OVER (PARTITION BY m_id) AS parts FROM shares) GROUP BY ALL
"""

TREE_SUBTREE_RANGES = TREE_SUBTREE

TREE_OUTLINE_INDEX = f"""{TREE_CTES}, heads AS (
    SELECT m_id, seen, coalesce(list_min(seen[list_position(seen, loop_entry):]), last_id) AS top_id
    FROM tops
), routes AS (
    SELECT h.m_id, top_id, count(*)::INT AS tree_level,
           list((length(coalesce(mer_code, '')), coalesce(mer_code, ''), a.m_id)
                ORDER BY distance DESC) AS route
    FROM heads h JOIN paths ON descendant_id = h.m_id JOIN activities a ON a.m_id = ancestor_id
    WHERE distance < list_position(h.seen, top_id) GROUP BY ALL
), places AS (
    SELECT *, row_number() OVER (PARTITION BY top_id ORDER BY route) AS place FROM routes
)
SELECT a.m_id, a.top_id, a.place, a.tree_level, min(d.place) AS first_place,
       max(d.place) AS last_place
FROM places a JOIN paths ON ancestor_id = a.m_id JOIN places d ON d.m_id = descendant_id
GROUP BY ALL
"""

TREE_SQL_FUNCTIONS = f"""
WITH activity_requests AS (SELECT * REPLACE ('lookup' AS kind) FROM main.activity_requests)
SELECT request_id, node_exists, m_id, parent_id, is_leaf, child_count, member_count, is_member,
       sibling_sum, children_sum, parent_fin, fixed_id, allowed, year_start, year_stop
FROM ({TREE_LOOKUP})
JOIN ({TREE_NODE_COUNTS}) USING (request_id)
JOIN ({TREE_HAS_MEMBER}) USING (request_id)
JOIN ({BUDGET_FAMILY_SUMS}) USING (request_id)
JOIN ({BUDGET_ALLOWED_AMOUNT}) USING (request_id)
JOIN ({CLAMP_YEARS}) USING (request_id)
LEFT JOIN ({BUDGET_FIXED_ANCESTOR}) USING (m_id)
"""
