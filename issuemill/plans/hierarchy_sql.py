"""DuckDB SQL equivalents of the hierarchy jobs."""

from issuemill.plans.edits_sql import MERGED_ISSUES


def paths(table: str) -> str:
    """Return SQL selecting ``id, parent_id, path`` for rows reachable from a root."""
    return f"""
    WITH RECURSIVE links AS (SELECT id, parent_id FROM {table}), walk AS (
        SELECT id, parent_id, [id] AS path FROM links WHERE parent_id IS NULL
        UNION ALL
        SELECT l.id, l.parent_id, w.path || [l.id] FROM links l JOIN walk w ON l.parent_id = w.id
    )
    SELECT * FROM walk
    """


def nested_set_bounds_sql(table: str, *, per_root: bool = False) -> str:
    """Return SQL computing ``id, root_id, lft, rgt`` from depth-first entry and exit order."""
    return f"""
    SELECT id, root_id, min(counter) AS lft, max(counter) AS rgt
    FROM (SELECT *, row_number() OVER ({"PARTITION BY root_id" if per_root else ""}
                                       ORDER BY moment) AS counter
          FROM (SELECT id, path[1] AS root_id, unnest([path, path || [NULL]]) AS moment
                FROM ({paths(table)})))
    GROUP BY id, root_id
    """


_REPAIRED_BOUNDS = (
    "coalesce(b.root_id, i.root_id) AS root_id, coalesce(b.lft, i.lft) AS lft, "
    "coalesce(b.rgt, i.rgt) AS rgt"
)

REBUILD_NESTED_SET = f"""
SELECT id, parent_id, {_REPAIRED_BOUNDS} FROM issues i LEFT JOIN ({nested_set_bounds_sql("issues")}) b USING (id)
"""

REBUILD_NESTED_SET_PER_ROOT = f"""
SELECT id, {_REPAIRED_BOUNDS},
       b.id IS NOT NULL AND (b.root_id IS DISTINCT FROM i.root_id OR b.lft IS DISTINCT FROM i.lft
                             OR b.rgt IS DISTINCT FROM i.rgt) AS changed
FROM issues i LEFT JOIN ({nested_set_bounds_sql("issues", per_root=True)}) b USING (id)
"""

ISSUE_ROOTS = f"""
SELECT id, path[1] AS root_id, (len(path) - 1)::INT AS depth, path FROM ({paths("issues")})
"""

ISSUE_ANCESTORS = f"""
SELECT id, unnest(path) AS ancestor_id, (len(path) - generate_subscripts(path, 1))::INT AS distance
FROM ({paths("issues")})
"""

SIBLING_OFFSETS = f"""
SELECT id, parent_id, subtree_size,
       (sum(subtree_size) OVER siblings - subtree_size)::BIGINT AS size_before,
       row_number() OVER siblings AS sibling_rank
FROM (SELECT ancestor_id AS id, count(*) AS subtree_size FROM ({ISSUE_ANCESTORS}) GROUP BY 1)
JOIN issues USING (id)
WINDOW siblings AS (PARTITION BY parent_id ORDER BY id)
"""


def unreachable_nodes_sql(table: str) -> str:
    """Return SQL selecting ``id, parent_id, reason`` for rows unreachable from any root."""
    return f"""
    SELECT id, parent_id, CASE WHEN parent_id IN (SELECT id FROM {table})
                               THEN 'unreachable_parent' ELSE 'missing_parent' END AS reason
    FROM {table} WHERE id NOT IN (SELECT id FROM ({paths(table)}))
    """


UNREACHABLE_ISSUES = unreachable_nodes_sql("issues")

# Follow each issue's parent pointers until a node repeats. A path back to its start is a cycle.
PARENT_CYCLES = """
WITH RECURSIVE climb AS (
    SELECT id, parent_id AS next_id, [id] AS seen FROM issues
    UNION ALL
    SELECT c.id, i.parent_id, c.seen || [i.id]
    FROM climb c JOIN issues i ON i.id = c.next_id WHERE NOT list_contains(c.seen, i.id)
), loops AS (
    SELECT id, seen, list_min(seen[list_position(seen, next_id):]) AS cycle_id
    FROM climb WHERE list_contains(seen, next_id)
)
SELECT head.cycle_id, len(head.seen)::INT AS cycle_length, head.seen AS members,
       count(*) - len(head.seen) AS issues_below
FROM loops head JOIN loops other ON other.cycle_id = head.id
GROUP BY head.cycle_id, head.seen
"""

ISSUES_ON_CYCLES = f"""
SELECT unnest(members) AS id, cycle_id,
       (cycle_length + 1 - generate_subscripts(members, 1)) % cycle_length AS steps
FROM ({PARENT_CYCLES})
"""

REATTACH_UNREACHABLE_ISSUES = f"""
WITH judged AS (
    SELECT id, parent_id,
           CASE WHEN parent_id NOT IN (SELECT id FROM issues) THEN 'orphan'
                WHEN id IN (SELECT cycle_id FROM ({PARENT_CYCLES})) THEN 'cycle'
                ELSE 'none' END AS action
    FROM issues
), whole AS (
    SELECT id, CASE WHEN action = 'none' THEN parent_id END AS parent_id, action FROM judged
)
SELECT id, parent_id, root_id, lft, rgt, action FROM whole JOIN ({nested_set_bounds_sql("whole")}) USING (id)
"""

RENUMBER_AFTER_MOVES = f"""
WITH moved AS ({MERGED_ISSUES})
SELECT id, moved.parent_id, later.root_id, later.lft, later.rgt, earlier.root_id AS old_root_id
FROM issues JOIN moved USING (id)
LEFT JOIN ({nested_set_bounds_sql("issues", per_root=True)}) earlier USING (id)
LEFT JOIN ({nested_set_bounds_sql("moved", per_root=True)}) later USING (id)
WHERE issues.parent_id IS DISTINCT FROM moved.parent_id
   OR earlier.root_id IS DISTINCT FROM later.root_id
   OR earlier.lft IS DISTINCT FROM later.lft OR earlier.rgt IS DISTINCT FROM later.rgt
"""

NESTED_SET_AUDIT = """
WITH nodes AS (
    SELECT id, parent_id, root_id, lft, rgt, root_id IS NOT NULL AND lft < rgt AS sound FROM issues
), checked AS (
    SELECT n.id, [
        CASE WHEN n.root_id IS NULL OR n.lft IS NULL OR n.rgt IS NULL THEN 'unset' END,
        CASE WHEN n.lft >= n.rgt THEN 'inverted' END,
        CASE WHEN n.parent_id IS NOT NULL AND p.id IS NULL THEN 'missing_parent' END,
        CASE WHEN n.parent_id IS NULL AND n.root_id <> n.id OR n.root_id <> p.root_id
             THEN 'wrong_root' END,
        CASE WHEN n.sound AND p.sound AND NOT (p.lft < n.lft AND n.rgt < p.rgt)
             THEN 'outside_parent' END,
        CASE WHEN n.sound AND EXISTS (
                 SELECT 1 FROM nodes s
                 WHERE s.sound AND s.id <> n.id AND s.parent_id = n.parent_id
                   AND s.root_id = n.root_id AND s.lft <= n.rgt AND n.lft <= s.rgt)
             THEN 'overlaps_sibling' END] AS checks
    FROM nodes n LEFT JOIN nodes p ON p.id = n.parent_id
)
SELECT id, list_filter(checks, lambda fault: fault IS NOT NULL) AS faults
FROM checked WHERE len(faults) > 0
"""

DESCENDANTS_BY_INTERVAL = """
SELECT i.id, count(d.id) AS contained, coalesce(sum(d.estimated_hours), 0) AS contained_hours
FROM issues i LEFT JOIN issues d ON d.root_id = i.root_id AND d.lft > i.lft AND d.lft < i.rgt
WHERE i.root_id IS NOT NULL AND i.lft < i.rgt
GROUP BY i.id
"""
