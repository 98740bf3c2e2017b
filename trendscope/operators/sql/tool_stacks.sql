-- Tools with their companions, grouped by everything that chains of companions join.
WITH RECURSIVE pairs AS MATERIALIZED (SELECT * FROM ({tool_pairs})),
ranked AS (
    SELECT tool, companion, overlap, row_number() OVER (PARTITION BY tool ORDER BY overlap DESC, companion) AS place
    FROM (SELECT tool_a AS tool, tool_b AS companion, overlap FROM pairs
          UNION ALL SELECT tool_b, tool_a, overlap FROM pairs)
),
linked AS MATERIALIZED (SELECT tool, companion, overlap FROM ranked WHERE place = 1),
links AS MATERIALIZED (SELECT tool AS a, companion AS b FROM linked UNION SELECT companion, tool FROM linked),
reached(tool, other) AS (
    SELECT tool, tool FROM linked
    UNION SELECT r.tool, l.b FROM reached AS r JOIN links AS l ON l.a = r.other
)
SELECT tool, companion, overlap, min(other) AS stack, count(*) AS stack_size
FROM linked JOIN reached USING (tool) GROUP BY tool, companion, overlap
