"""Reference SQL (DuckDB dialect) for the exact anomaly jobs: ingest, dictionaries and feature rows."""

LOAD_TRANSACTIONS_SQL = """
SELECT DISTINCT ON (transaction_id) transaction_id, customer_id,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       hour_of_day, day_of_week, merchant_category, country, created_at, memo
FROM transactions
"""

_DICTIONARIES = """
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::BIGINT AS code FROM (
  SELECT DISTINCT 'merchant_category' AS column_name, coalesce(merchant_category, 'nan') AS value FROM transactions
  UNION
  SELECT DISTINCT 'country' AS column_name, coalesce(country, 'nan') AS value FROM transactions)
"""

CATEGORY_LABEL_ENCODE_SQL = _DICTIONARIES

ANOMALY_FEATURES_SQL = f"""
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM transactions),
d AS ({_DICTIONARIES})
SELECT tx.transaction_id,
       CASE WHEN tx.amount IS NULL OR isnan(tx.amount) THEN 0.0 ELSE tx.amount END AS amount,
       coalesce(tx.hour_of_day, 0) AS hour_of_day, coalesce(tx.day_of_week, 0) AS day_of_week,
       m.code AS cat_code, c.code AS country_code
FROM tx
JOIN d m ON m.column_name = 'merchant_category' AND m.value = coalesce(tx.merchant_category, 'nan')
JOIN d c ON c.column_name = 'country' AND c.value = coalesce(tx.country, 'nan')
"""
