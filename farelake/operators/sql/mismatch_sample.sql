SELECT * FROM {{ reconcile_gold }} ORDER BY ALL NULLS FIRST LIMIT 20
