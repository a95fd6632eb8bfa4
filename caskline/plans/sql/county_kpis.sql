-- Leading county, counties covered and revenue share without a county.
WITH c AS (SELECT county, sum(total_revenue) AS rev FROM county_mart GROUP BY 1)
SELECT
  (SELECT county FROM c WHERE county <> 'UNASSIGNED' ORDER BY rev DESC NULLS LAST, county LIMIT 1) AS leading_county,
  (SELECT count(DISTINCT county) FROM c WHERE county <> 'UNASSIGNED') AS counties_covered,
  CASE WHEN (SELECT sum(rev) FROM c) > 0 AND (SELECT sum(rev) FROM c WHERE county = 'UNASSIGNED') IS NOT NULL
       THEN (SELECT sum(rev) FROM c WHERE county = 'UNASSIGNED') / (SELECT sum(rev) FROM c)
       ELSE 0.0 END AS leakage
