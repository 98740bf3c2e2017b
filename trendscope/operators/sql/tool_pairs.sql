-- Tools named together in a row, with the repos that name either of them in any row.
WITH named AS (SELECT DISTINCT repo_name, tool FROM (
    SELECT repo_name, unnest(tools) AS tool FROM ({trailing_window})) WHERE tool IS NOT NULL),
paired AS (
    SELECT a.tool AS tool_a, b.tool AS tool_b, count(DISTINCT w.repo_name) AS repos
    FROM ({trailing_window}) AS w, unnest(w.tools) AS a(tool), unnest(w.tools) AS b(tool)
    WHERE a.tool < b.tool GROUP BY ALL
),
counted AS (
    SELECT p.*, (SELECT count(DISTINCT n.repo_name) FROM named AS n WHERE n.tool = p.tool_a OR n.tool = p.tool_b) AS either
    FROM paired AS p
)
SELECT tool_a, tool_b, repos, either, repos / either AS overlap FROM counted
