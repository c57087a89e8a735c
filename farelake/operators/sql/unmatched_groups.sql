SELECT * FROM {{ reconcile_gold }} WHERE problem IN ('missing', 'unexpected')
