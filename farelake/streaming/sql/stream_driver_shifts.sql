SELECT * FROM {{ driver_shifts }}
