SELECT 'silver' AS layer, count(*) AS row_count FROM silver_trips
UNION ALL
SELECT 'gold', count(*) FROM published_metrics
