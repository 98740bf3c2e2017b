-- Tools that entered or left a category since the previous edition, or changed tier or direction.
SELECT coalesce(a.tool, b.tool) AS tool, coalesce(a.category, b.category) AS category,
       CASE WHEN b.here IS NULL THEN 'entered' WHEN a.here IS NULL THEN 'left' ELSE 'moved' END AS change,
       b.maturity AS maturity_before, a.maturity AS maturity_after,
       b.direction AS direction_before, a.direction AS direction_after
FROM (SELECT *, true AS here FROM ({new_edition})) AS a
FULL JOIN (SELECT *, true AS here FROM ({old_edition})) AS b
  ON a.tool IS NOT DISTINCT FROM b.tool AND a.category IS NOT DISTINCT FROM b.category
WHERE a.here IS NULL OR b.here IS NULL OR (a.maturity, a.direction) IS DISTINCT FROM (b.maturity, b.direction)
