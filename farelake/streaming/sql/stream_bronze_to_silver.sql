SELECT * FROM {{ bronze_to_silver }} ANTI JOIN silver_trips USING (event_id)
