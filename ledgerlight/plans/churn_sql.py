"""Reference SQL (DuckDB dialect) for the exact churn jobs (those that involve no model)."""

_SUMMARY_COLUMNS = """
count(*) AS total_customers,
coalesce(sum(churned), 0)::BIGINT AS churned,
(count(*) - coalesce(sum(churned), 0))::BIGINT AS retained,
printf('%.1f', 100.0 * coalesce(sum(churned), 0) / count(*))::DOUBLE AS churn_rate_pct,
printf('%.1f', avg(tenure_months))::DOUBLE AS avg_tenure_months,
printf('%.1f', avg(support_tickets))::DOUBLE AS avg_support_tickets,
count(*) FILTER (WHERE support_tickets >= 6) AS high_risk_estimate
"""

CHURN_SUMMARY_SQL = f"SELECT {_SUMMARY_COLUMNS} FROM (SELECT DISTINCT * FROM subscribers)"

CHURN_SUMMARY_BY_PLAN_SQL = f"SELECT plan_type, {_SUMMARY_COLUMNS} FROM (SELECT DISTINCT * FROM subscribers) GROUP BY plan_type"

_PLANS = """
(SELECT v AS plan_type, (row_number() OVER (ORDER BY v) - 1)::BIGINT AS code
 FROM (SELECT DISTINCT coalesce(plan_type, 'nan') AS v FROM subscribers))
"""

PLAN_LABEL_ENCODE_SQL = f"SELECT plan_type, code FROM {_PLANS}"

PLAN_LABEL_APPLY_SQL = f"""
SELECT r.request_id, r.plan_type, coalesce(d.code, 1)::BIGINT AS plan_code
FROM (SELECT DISTINCT request_id, coalesce(plan_type, 'standard') AS plan_type FROM churn_requests) r
LEFT JOIN {_PLANS} d ON r.plan_type = d.plan_type
"""

CONFORM_CHURN_REQUESTS_SQL = """
SELECT DISTINCT request_id, received_at, customer_id, coalesce(age, 35) AS age, coalesce(tenure_months, 12) AS tenure_months,
       coalesce(monthly_usage_gb, 15.0) AS monthly_usage_gb, coalesce(support_tickets, 3) AS support_tickets,
       coalesce(plan_type, 'standard') AS plan_type
FROM churn_requests
"""

LOAD_SUBSCRIBERS_SQL = """
SELECT DISTINCT customer_id, age, tenure_months,
       CASE WHEN isnan(monthly_usage_gb) THEN NULL ELSE monthly_usage_gb END AS monthly_usage_gb,
       support_tickets, plan_type, churned
FROM subscribers
"""
