SELECT * FROM {{ bronze_records }} WHERE len(failed_rules) > 0
