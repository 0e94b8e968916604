-- uses: sales
SELECT
    customer_id,
    count(*) AS unpaid_orders,
    sum(debt) AS amount_outstanding,
    sum(if(age <= 30, debt, 0)) AS due_0_30,
    sum(if(age > 30 AND age <= 60, debt, 0)) AS due_31_60,
    sum(if(age > 60 AND age <= 90, debt, 0)) AS due_61_90,
    sum(if(age > 90, debt, 0)) AS due_over_90,
    sum(if(age IS NULL, debt, 0)) AS due_undated
FROM (SELECT customer_id, order_total - amount_paid AS debt, DATE '2025-01-15' - order_date AS age FROM sales)
WHERE debt > 0
GROUP BY customer_id
