SELECT * FROM {{ reconcile_gold }} WHERE problem = 'different'
