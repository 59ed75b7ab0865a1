SELECT
    *,
    (1 + 5 * (rank() OVER (t ORDER BY recency DESC) - 1) // count(*) OVER t)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (t ORDER BY frequency) - 1) // count(*) OVER t)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (t ORDER BY net) - 1) // count(*) OVER t)::INTEGER AS m_score
FROM {customer_activity}
WINDOW t AS (PARTITION BY tenant)
