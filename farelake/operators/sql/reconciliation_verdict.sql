SELECT *, expected_groups > 0 AND mismatches = 0 AS passed
FROM (
    SELECT (SELECT count(*) FROM silver_trips) AS silver_rows,
           (SELECT count(DISTINCT (event_date, pickup_zone)) FROM silver_trips) AS expected_groups,
           (SELECT count(*) FROM published_metrics) AS actual_groups,
           count(*) AS mismatches,
           count(*) FILTER (problem = 'missing') AS missing_groups,
           count(*) FILTER (problem = 'unexpected') AS unexpected_groups,
           count(*) FILTER (problem = 'different') AS different_groups,
           (
               SELECT count(*) FROM (
                   SELECT 1 FROM published_metrics
                   WHERE event_date IS NOT NULL AND pickup_zone IS NOT NULL
                   GROUP BY event_date, pickup_zone HAVING count(*) > 1
               )
           ) AS repeated_keys
    FROM {{ reconcile_gold }}
)
