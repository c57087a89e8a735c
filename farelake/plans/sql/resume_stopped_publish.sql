SELECT 1 AS run_no, * FROM published_metrics
UNION ALL
SELECT 2, * FROM {{ silver_to_gold }}
