-- Two-pass median fill of scoring-request amounts: missing first, then infinities.
WITH b AS (
  SELECT request_id,
    CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS value,
    CASE WHEN lower(CAST(gas_price AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE gas_price END AS gas_price,
    CASE WHEN lower(CAST(gas_used AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE gas_used END AS gas_used
  FROM score_requests
),
m1 AS (SELECT quantile_cont(value, 0.5) AS v, quantile_cont(gas_price, 0.5) AS g, quantile_cont(gas_used, 0.5) AS u FROM b),
p1 AS (
  SELECT request_id, coalesce(value, m1.v) AS value, coalesce(gas_price, m1.g) AS gas_price,
         coalesce(gas_used, m1.u) AS gas_used
  FROM b CROSS JOIN m1
),
m2 AS (
  SELECT quantile_cont(CASE WHEN NOT isinf(value) THEN value END, 0.5) AS v,
         quantile_cont(CASE WHEN NOT isinf(gas_price) THEN gas_price END, 0.5) AS g,
         quantile_cont(CASE WHEN NOT isinf(gas_used) THEN gas_used END, 0.5) AS u
  FROM p1
)
SELECT request_id,
  CASE WHEN isinf(value) THEN coalesce(m2.v, value) ELSE value END AS value,
  CASE WHEN isinf(gas_price) THEN coalesce(m2.g, gas_price) ELSE gas_price END AS gas_price,
  CASE WHEN isinf(gas_used) THEN coalesce(m2.u, gas_used) ELSE gas_used END AS gas_used
FROM p1 CROSS JOIN m2
