-- One typed record per line that is not blank.
SELECT * EXCLUDE (path, line_no, object, is_blank) FROM {{ typed_lines }} WHERE NOT is_blank
