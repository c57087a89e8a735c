WITH trips AS (SELECT * FROM silver_trips)
SELECT * FROM {{ metrics_of_trips }}
