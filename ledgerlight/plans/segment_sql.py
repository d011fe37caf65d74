"""Reference SQL (DuckDB dialect) for the exact segmentation jobs."""

RFM_FEATURES_SQL = """
SELECT customer_id, (DATE '2026-07-01' - max(created_at)::DATE)::INT AS recency, count(*) AS frequency,
       coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18,2) END), 0)::DOUBLE AS monetary
FROM (SELECT DISTINCT ON (transaction_id) * FROM transactions)
WHERE customer_id IS NOT NULL GROUP BY 1
"""

STANDARDIZE_RFM_SQL = """
WITH kept AS (
  SELECT DISTINCT * FROM rfm_records
  WHERE recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL AND NOT isnan(monetary)),
s AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
             avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM kept)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0 ELSE (recency - mr) / sr END AS recency_z,
       CASE WHEN sf = 0 THEN 0 ELSE (frequency - mf) / sf END AS frequency_z,
       CASE WHEN sm = 0 THEN 0 ELSE (monetary - mm) / sm END AS monetary_z
FROM kept JOIN s ON true
"""
