SELECT * EXCLUDE (failed_rules) FROM {{ bronze_records }} WHERE len(failed_rules) = 0
