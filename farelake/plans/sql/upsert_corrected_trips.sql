WITH changes AS {{ corrected_trips }}
SELECT * FROM {{ compact_silver }} ANTI JOIN changes USING (event_id)
UNION ALL
SELECT * FROM changes
