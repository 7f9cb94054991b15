WITH sailed AS (
    SELECT v.carrier, s.atd, s.ata, CASE WHEN isfinite(s.confirmed_volume) THEN s.confirmed_volume ELSE 0 END AS volume
    FROM shipments s JOIN vessel_registry v ON v.id = s.vessel_id
    WHERE s.deleted_at IS NULL AND lower(trim(s.shipment_status)) <> 'cancelled' AND s.atd IS NOT NULL AND (s.ata IS NULL OR s.ata > s.atd)
), last_day AS (
    SELECT greatest(max(atd), coalesce(max(ata), max(atd))) AS day FROM sailed
), days AS (
    SELECT carrier, volume, unnest(generate_series(atd, coalesce(ata - 1, (SELECT day FROM last_day)), INTERVAL 1 DAY))::DATE AS day FROM sailed
)
SELECT day, carrier, count(*) AS n, coalesce(sum(volume), 0)::DOUBLE AS confirmed_volume FROM days GROUP BY day, carrier
