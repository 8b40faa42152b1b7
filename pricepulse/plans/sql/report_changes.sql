-- Saved report rows that occur more or less often in the rerun than in the first run.
WITH runs AS (
  SELECT * FROM saved_reports
  WHERE edition_id IS NOT NULL AND report IS NOT NULL AND rerun IS NOT NULL AND fields IS NOT NULL
), both_runs AS (
  SELECT edition_id, report FROM runs GROUP BY ALL HAVING count(DISTINCT rerun) = 2
)
SELECT edition_id, report, fields, count(*) FILTER (NOT rerun) AS rows_before, count(*) FILTER (rerun) AS rows_after
FROM runs JOIN both_runs USING (edition_id, report)
GROUP BY ALL HAVING rows_before <> rows_after
