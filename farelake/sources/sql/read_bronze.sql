SELECT * EXCLUDE (failed_rules), timezone('UTC', event_timestamp)::DATE AS event_date
FROM {{ bronze_records }}
