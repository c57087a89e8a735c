SELECT (row_number() OVER (ORDER BY event_date DESC, trip_count DESC, pickup_zone))::INTEGER
           AS position, *
FROM {{ daily_zone_metrics }}
QUALIFY position <= 20
