WITH scaled AS (
    SELECT *, [tpep_pickup_datetime, tpep_dropoff_datetime] AS ticks,
           [[scale FOR scale IN [1, 1000, 1000000, 1000000000] IF t // scale BETWEEN 946684800 AND 4102444799][1]
            FOR t IN ticks] AS scales
    FROM source_trips_old
), repaired AS (
    SELECT *,
           [CASE scales[i] WHEN 1 THEN 'seconds' WHEN 1000 THEN 'milliseconds' WHEN 1000000 THEN 'microseconds'
                           WHEN 1000000000 THEN 'nanoseconds' ELSE if(ticks[i] IS NULL, 'missing', 'none') END
            FOR i IN [1, 2]] AS units,
           [make_timestamp(t) FOR t IN ticks] AS sent,
           [make_timestamp(CAST(CAST(ticks[i] AS HUGEINT) * 1000000 // coalesce(scales[i], 1000000) AS BIGINT))
            FOR i IN [1, 2]] AS meant
    FROM scaled
    WHERE scales[1] <> 1000000 OR scales[2] <> 1000000
), decided AS (
    SELECT *, [CASE t[1] BETWEEN TIMESTAMP '2020-01-01' AND t[2] AND t[1] < TIMESTAMP '2026-11-01'
                   WHEN true THEN 'valid' WHEN false THEN 'quarantined' ELSE 'undecided' END
               FOR t IN [sent, meant]] AS verdicts
    FROM repaired
)
SELECT file_month, vendorid AS vendor_id, units[1] AS pickup_unit, units[2] AS dropoff_unit,
       meant[1] AS pickup_datetime, meant[2] AS dropoff_datetime, total_amount,
       verdicts[1] AS verdict_as_sent, verdicts[2] AS verdict_if_repaired
FROM decided
