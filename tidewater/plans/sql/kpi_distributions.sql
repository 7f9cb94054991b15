WITH s AS (
  SELECT
    CASE WHEN isnan(volume_booked) OR isinf(volume_booked) THEN NULL ELSE volume_booked END AS vb,
    CASE WHEN isnan(confirmed_volume) OR isinf(confirmed_volume) THEN NULL ELSE confirmed_volume END AS cf,
    CASE WHEN isnan(charged_volume) OR isinf(charged_volume) THEN NULL ELSE charged_volume END AS ch,
    date_diff('day', eta, ata) AS eta_dev
  FROM shipments
  WHERE deleted_at IS NULL AND NOT coalesce(lower(trim(shipment_status)) = 'cancelled', false)
),
v AS (
  SELECT 'KPI1' AS kpi_id, CASE WHEN ch <> 0 AND cf > 0 THEN round(ch / cf, 4) END AS value FROM s UNION ALL
  SELECT 'KPI2', CASE WHEN cf <> 0 AND vb > 0 THEN round(cf / vb, 4) END FROM s UNION ALL
  SELECT 'KPI5', CAST(eta_dev AS DOUBLE) FROM s
)
SELECT kpi_id, CAST(value AS DOUBLE) AS value, CAST(count(*) AS BIGINT) AS n FROM v WHERE value IS NOT NULL GROUP BY kpi_id, value
