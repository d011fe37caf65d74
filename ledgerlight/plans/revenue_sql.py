"""Reference SQL (DuckDB dialect) for the revenue jobs, over tables registered as views by name.

Tests run these next to the Spark jobs and compare the rows.  Rounding uses
``printf('%.Nf', x)::DOUBLE``, which rounds the exact binary value as the jobs do.
"""

_INDEXED = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, year, month ORDER BY reported_at DESC) AS rn
  FROM revenue_monthly),
idx AS (
  SELECT series_id, year, month, revenue, customers,
         (row_number() OVER (PARTITION BY series_id ORDER BY year, month) - 1)::INT AS t
  FROM ranked WHERE rn = 1)
"""

_LATEST_INDEXED = _INDEXED + """,
periods AS (SELECT series_id, count(*) AS m FROM idx GROUP BY 1),
pts AS (SELECT * FROM idx WHERE revenue IS NOT NULL AND NOT isnan(revenue)),
fit AS (
  SELECT series_id, count(*) AS n, avg(revenue) AS mean, regr_slope(revenue, t) AS b,
         regr_intercept(revenue, t) AS a, regr_r2(revenue, t) AS r2
  FROM pts GROUP BY 1 HAVING count(*) >= 6),
resid AS (
  SELECT f.series_id, stddev_pop(p.revenue - (f.a + f.b * p.t)) AS s
  FROM pts p JOIN fit f USING (series_id) GROUP BY 1)
"""

SERIES_INDEX_SQL = "WITH " + _LATEST_INDEXED + """
SELECT series_id, year, month, t, revenue, customers FROM idx
"""

REVENUE_TREND_SQL = "WITH " + _LATEST_INDEXED + """
SELECT series_id, n AS history_periods,
       printf('%.2f', mean)::DOUBLE AS average_historical,
       printf('%.4f', coalesce(r2, 1.0))::DOUBLE AS r_squared,
       printf('%.2f', CASE WHEN mean = 0 THEN 0 ELSE 100 * b / mean END)::DOUBLE AS monthly_growth_trend_pct,
       CASE WHEN b > 0 THEN 'upward' ELSE 'downward' END AS trend_direction
FROM fit
"""

REVENUE_FORECAST_SQL = "WITH " + _LATEST_INDEXED + """,
steps AS (
  SELECT f.series_id, s.i AS step, f.a + f.b * (p.m - 1 + s.i) AS f, 1.96 * r.s AS band
  FROM fit f JOIN periods p USING (series_id) JOIN resid r USING (series_id)
  JOIN (SELECT unnest([1, 2, 3]) AS i) s ON true)
SELECT series_id, step::INT AS step, 'Month +' || step AS period,
       printf('%.2f', f)::DOUBLE AS forecast,
       printf('%.2f', greatest(0, f - band))::DOUBLE AS lower_bound,
       printf('%.2f', f + band)::DOUBLE AS upper_bound,
       '95%' AS confidence
FROM steps
"""

REVENUE_FORECAST_BACKTEST_SQL = "WITH " + _INDEXED + """,
placed AS (SELECT series_id, t, revenue, t - count(*) OVER (PARTITION BY series_id) + 4 AS step FROM idx),
pts AS (SELECT * FROM placed WHERE revenue IS NOT NULL AND NOT isnan(revenue)),
fit AS (
  SELECT series_id, regr_slope(revenue, t) AS b, regr_intercept(revenue, t) AS a
  FROM pts WHERE step < 1 GROUP BY 1 HAVING count(*) >= 6),
resid AS (
  SELECT series_id, 1.96 * stddev_pop(revenue - (a + b * t)) AS band
  FROM pts JOIN fit USING (series_id) WHERE step < 1 GROUP BY 1),
made AS (
  SELECT series_id, revenue,
         printf('%.2f', a + b * t)::DOUBLE AS forecast,
         printf('%.2f', greatest(0, a + b * t - band))::DOUBLE AS low,
         printf('%.2f', a + b * t + band)::DOUBLE AS high
  FROM pts JOIN fit USING (series_id) JOIN resid USING (series_id) WHERE step >= 1)
SELECT series_id, count(*)::INT AS tested_periods, avg(abs(revenue - forecast)) AS mean_abs_error,
       100 * sum(abs(revenue - forecast)) / nullif(sum(abs(revenue)), 0) AS error_pct,
       count(*) FILTER (WHERE revenue BETWEEN low AND high)::INT AS periods_in_band
FROM made GROUP BY 1
"""

REVENUE_SUMMARY_SQL = "WITH " + _LATEST_INDEXED + """
SELECT series_id, count(*) AS total_periods,
       printf('%.2f', sum(revenue::DECIMAL(18,2)))::DOUBLE AS total_revenue,
       printf('%.2f', sum(revenue::DECIMAL(18,2))::DOUBLE / count(revenue))::DOUBLE AS avg_monthly_revenue,
       printf('%.2f', min(revenue))::DOUBLE AS min_revenue,
       printf('%.2f', max(revenue))::DOUBLE AS max_revenue,
       printf('%.2f', arg_min(revenue, t) FILTER (WHERE revenue IS NOT NULL))::DOUBLE AS first_revenue,
       printf('%.2f', arg_max(revenue, t) FILTER (WHERE revenue IS NOT NULL))::DOUBLE AS latest_revenue,
       printf('%.1f', CASE WHEN arg_min(revenue, t) FILTER (WHERE revenue IS NOT NULL) = 0 THEN NULL ELSE
         (arg_max(revenue, t) FILTER (WHERE revenue IS NOT NULL) - arg_min(revenue, t) FILTER (WHERE revenue IS NOT NULL))
         * 100 / arg_min(revenue, t) FILTER (WHERE revenue IS NOT NULL) END)::DOUBLE AS growth_total_pct
FROM idx GROUP BY 1
"""

REVENUE_DIGEST_SQL = "WITH " + _LATEST_INDEXED + """,
nxt AS (
  SELECT f.series_id, f.a + f.b * p.m AS f, 1.96 * r.s AS band
  FROM fit f JOIN periods p USING (series_id) JOIN resid r USING (series_id))
SELECT series_id,
       CASE WHEN b > 0 THEN 'upward' ELSE 'downward' END AS trend_direction,
       printf('%.2f', CASE WHEN mean = 0 THEN 0 ELSE 100 * b / mean END)::DOUBLE AS monthly_growth_trend_pct,
       printf('%.4f', coalesce(r2, 1.0))::DOUBLE AS r_squared,
       printf('%.2f', mean)::DOUBLE AS average_historical,
       printf('%.2f', nxt.f)::DOUBLE AS next_forecast,
       printf('%.2f', greatest(0, nxt.f - band))::DOUBLE AS next_lower,
       printf('%.2f', nxt.f + band)::DOUBLE AS next_upper
FROM fit JOIN nxt USING (series_id)
"""

_MONTHLY = """
monthly AS (
  SELECT year(created_at)::INT AS year, month(created_at)::INT AS month,
         coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18,2) END), 0)::DOUBLE AS revenue,
         count(DISTINCT customer_id) AS customers
  FROM (SELECT DISTINCT ON (transaction_id) * FROM transactions)
  GROUP BY 1, 2)
"""

MONTHLY_REVENUE_ROLLUP_SQL = "WITH " + _MONTHLY + """
SELECT year, month, printf('%.2f', revenue)::DOUBLE AS revenue, customers,
       printf('%.2f', CASE WHEN customers = 0 THEN NULL ELSE revenue / customers END)::DOUBLE AS avg_revenue_per_customer
FROM monthly
"""

REVENUE_FORECAST_FROM_TRANSACTIONS_SQL = "WITH " + _MONTHLY + """,
idx AS (SELECT printf('%.2f', revenue)::DOUBLE AS y, (row_number() OVER (ORDER BY year, month) - 1) AS t FROM monthly),
fit AS (SELECT count(*) AS m, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM idx HAVING count(*) >= 6),
resid AS (SELECT stddev_pop(y - (a + b * t)) AS s FROM idx JOIN fit ON true),
steps AS (SELECT s.i AS step, a + b * (m - 1 + s.i) AS f, 1.96 * resid.s AS band
          FROM fit JOIN resid ON true JOIN (SELECT unnest([1, 2, 3]) AS i) s ON true)
SELECT step::INT AS step, 'Month +' || step AS period,
       printf('%.2f', f)::DOUBLE AS forecast,
       printf('%.2f', greatest(0, f - band))::DOUBLE AS lower_bound,
       printf('%.2f', f + band)::DOUBLE AS upper_bound,
       '95%' AS confidence
FROM steps
"""

FORECAST_SERIES_SQL = "WITH " + _LATEST_INDEXED + """,
steps AS (
  SELECT f.series_id, s.i AS step, p.m, f.a + f.b * (p.m - 1 + s.i) AS f, 1.96 * r.s AS band
  FROM fit f JOIN periods p USING (series_id) JOIN resid r USING (series_id)
  JOIN (SELECT unnest([1, 2, 3]) AS i) s ON true)
SELECT series_id, 'history' AS kind, t, revenue AS value, NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound FROM idx
UNION ALL
SELECT series_id, 'forecast', (m - 1 + step)::INT, printf('%.2f', f)::DOUBLE,
       printf('%.2f', greatest(0, f - band))::DOUBLE, printf('%.2f', f + band)::DOUBLE
FROM steps
"""
