-- Every Bronze line with its batch, its typed trip fields and the rules it breaks.
WITH unmarked AS (
    SELECT *, regexp_replace(raw_line, '^\x{FEFF}', '') AS line FROM bronze_lines
), objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM unmarked
), texts AS (
    SELECT *,
           regexp_extract(
               object ->> 'event_timestamp',
               '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d)(:\d\d)?(:\d\d(?:\.\d+)?)?)?'
               || '(Z|[+-]\d\d(?::?\d\d)?)?$',
               ['day', 'hour', 'minute', 'second', 'zone']
           ) AS t,
           [
               try_cast(regexp_extract(
                   object ->> field,
                   '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity) *$',
                   1
               ) AS DOUBLE)
               FOR field IN ['distance_km', 'duration_min', 'fare_inr', 'passenger_count']
           ] AS numbers
    FROM objects
), typed AS (
    SELECT path,
           line_no,
           object,
           regexp_full_match(line, '[ \t\r]*') AS is_blank,
           regexp_replace(string_split(path, '/')[-1], '\.jsonl$', '') AS source_batch_id,
           object ->> 'event_id' AS event_id,
           try_cast(
               t.day || ' ' || coalesce(nullif(t.hour, ''), '00')
               || coalesce(nullif(t.minute, ''), ':00') || coalesce(nullif(t.second, ''), ':00')
               || coalesce(nullif(t.zone, ''), 'Z') AS TIMESTAMPTZ
           ) AS event_timestamp,
           object ->> 'pickup_zone' AS pickup_zone,
           object ->> 'dropoff_zone' AS dropoff_zone,
           numbers[1] AS distance_km,
           try_cast(trunc(numbers[2]) AS INTEGER) AS duration_min,
           numbers[3] AS fare_inr,
           try_cast(trunc(numbers[4]) AS INTEGER) AS passenger_count,
           object ->> 'payment_method' AS payment_method,
           object ->> 'vehicle_type' AS vehicle_type,
           object ->> 'driver_id' AS driver_id,
           object ->> 'batch_id' AS batch_id
    FROM texts
)
SELECT *,
       list_filter([
           if(event_id IS NOT NULL, NULL, 'event_id'),
           if(event_timestamp IS NOT NULL, NULL, 'event_timestamp'),
           if(pickup_zone IS NOT NULL, NULL, 'pickup_zone'),
           if(dropoff_zone IS NOT NULL, NULL, 'dropoff_zone'),
           if(distance_km > 0, NULL, 'distance_km'),
           if(duration_min > 0, NULL, 'duration_min'),
           if(fare_inr > 0, NULL, 'fare_inr'),
           if(passenger_count BETWEEN 1 AND 4, NULL, 'passenger_count')
       ], lambda rule: rule IS NOT NULL) AS failed_rules
FROM typed
