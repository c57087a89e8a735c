SELECT * FROM {{ daily_zone_metrics }}
