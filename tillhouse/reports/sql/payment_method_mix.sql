SELECT *, ifnull(collected::DOUBLE / nullif(sum(collected) OVER (PARTITION BY month), 0)::DOUBLE, 0) AS collected_share
FROM (
    SELECT
        date_trunc('month', created_at)::DATE AS month, method AS payment_method, payment_method_label, is_digital,
        count(*) AS attempts,
        count(*) FILTER (status = 'success') AS successes,
        count(*) FILTER (status = 'success') / count(*) AS success_rate,
        ifnull(sum(amount) FILTER (status = 'success'), 0) AS collected,
        ifnull(sum(amount) FILTER (status = 'refunded'), 0) AS refunded
    FROM raw_payments
    LEFT JOIN payment_methods known ON known.payment_method = method
    GROUP BY ALL
)
