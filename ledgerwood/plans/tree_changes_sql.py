"""Expected results of the tree change jobs, as DuckDB SQL over views named after the tables.

Jobs that must apply their requests sequentially have no reference query here.
"""

from ledgerwood.plans.tree_reports_sql import TREE_CTES

ASSIGN_SURROGATE_KEYS = f"""{TREE_CTES}, new_keys AS (
    SELECT min(request_id) AS request_id, mer_name, mer_code,
           row_number() OVER (ORDER BY min(request_id)) AS serial
    FROM calls WHERE kind = 'add_node' AND status = 'not_found' AND mer_name || mer_code IS NOT NULL
    GROUP BY mer_name, mer_code
)
SELECT request_id, mer_name, mer_code,
       serial + (SELECT coalesce(max(m_id), 999) FROM activities) AS m_id,
       serial + (SELECT coalesce(max(mer_node), 2499) FROM activities) AS mer_node
FROM new_keys
"""

_MEMBER_ADD_CTES = f"""{TREE_CTES}, alone AS (
    SELECT request_id, target AS m_id, person_id, c.mer_code, c.fin AS asked, n.fin, link_count,
           CASE WHEN target IS NULL OR person_id IS NULL THEN 'unresolved'
                WHEN child_count > 0 THEN 'not_leaf'
                WHEN EXISTS (FROM activity_members WHERE mer_id = target AND usr_id = person_id)
                    THEN 'already_member'
                WHEN link_count = 0 THEN 'linked'
                WHEN c.fin < n.fin THEN 'split' ELSE 'too_large' END AS verdict
    FROM calls c LEFT JOIN nodes n ON n.m_id = target LEFT JOIN link_counts l ON l.m_id = target
    WHERE kind = 'add_member'
), additions AS (
    SELECT *, if(verdict IN ('linked', 'split')
                 AND row_number() OVER (PARTITION BY m_id, verdict ORDER BY request_id) > 1,
                 'deferred', verdict) AS outcome
    FROM alone
)"""

MEMBER_ADD = f"""{_MEMBER_ADD_CTES}
SELECT request_id, m_id, person_id AS usr_id, outcome,
       CASE outcome WHEN 'linked' THEN mer_code WHEN 'split' THEN mer_code || '.2' END joined_code
FROM additions
"""

TREE_SPLIT_LEAF = f"""{_MEMBER_ADD_CTES}, halves AS (
    SELECT m_id, mer_code || '.1' AS mer_code, request_id, fin - asked AS fin, link_count
    FROM additions WHERE outcome = 'split'
    UNION ALL
    SELECT m_id, mer_code || '.2', request_id, asked, 1 FROM additions WHERE outcome = 'split'
)
SELECT m_id AS parent_id, mer_code, request_id, least(fin, cap)::DECIMAL(18,4) AS fin, link_count
FROM halves JOIN caps USING (m_id)
"""

TREE_SPLIT_BY_YEAR = f"""{TREE_CTES}, years AS (
    SELECT *, unnest(generate_series(year_start, year_stop))::INT AS child_year,
           ((fin::DECIMAL(28,4) * 10000)::BIGINT // (year_stop - year_start + 1)) * 0.0001 AS share
    FROM nodes JOIN link_counts USING (m_id) WHERE child_count = 0 AND year_stop > year_start
)
SELECT m_id AS parent_id, child_year,
       concat(mer_code, '.', child_year - year_start + 1) AS mer_code,
       if(child_year < year_stop, share, fin - share * (year_stop - year_start))::DECIMAL(18,4) fin,
       if(child_year = year_start, link_count, 0) AS link_count
FROM years
"""

MEMBER_REMOVE = f"""{TREE_CTES}
FROM activity_members WHERE NOT EXISTS (
    FROM calls JOIN nodes ON m_id = target
    WHERE kind = 'remove_member' AND child_count = 0 AND target = mer_id AND person_id = usr_id
)
"""

TREE_RENUMBER = f"""{TREE_CTES}, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY mer_parent
        ORDER BY length(coalesce(mer_code, '')), coalesce(mer_code, ''), m_id) AS place
    FROM activities
), codes AS (
    SELECT mer_node, mer_code AS code FROM activities a
    WHERE NOT EXISTS (FROM activities WHERE mer_node = a.mer_parent)
    UNION ALL
    SELECT r.mer_node, concat(code, '.', place)
    FROM codes c JOIN ranked r ON mer_parent = c.mer_node
)
SELECT m_id, mer_code AS old_code, coalesce(code, mer_code) AS mer_code
FROM activities LEFT JOIN codes USING (mer_node)
"""

TREE_COLLAPSE_LEAF = f"""{TREE_CTES}, folded AS (
    SELECT p.m_id, c.m_id AS absorbed_id, link_count AS gained
    FROM nodes c JOIN link_counts USING (m_id) JOIN nodes p ON p.mer_node = c.mer_parent
    WHERE c.child_count = 0 AND p.child_count = 1
)
SELECT m_id, mer_code, fin, absorbed_id, link_count + coalesce(gained, 0) AS link_count
FROM activities JOIN link_counts USING (m_id) LEFT JOIN folded USING (m_id)
WHERE m_id NOT IN (SELECT absorbed_id FROM folded)
"""
