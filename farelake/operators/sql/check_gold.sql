SELECT *, gold_rows > 0 AND isfinite(total_revenue) AND total_revenue >= 0 AS passed
FROM (
    SELECT count(*) AS gold_rows,
           coalesce(
               sum(total_revenue) FILTER (NOT isfinite(total_revenue)),
               round(sum(try_cast(total_revenue::VARCHAR AS DECIMAL(30, 6))), 2)::DOUBLE,
               0
           ) AS total_revenue
    FROM published_metrics
)
