SELECT * FROM {{ checked_paths }} WHERE path IN (SELECT path FROM bronze_listing)
