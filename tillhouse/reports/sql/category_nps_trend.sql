-- uses: fct_reviews
WITH scores AS (
    SELECT
        product_category,
        date_trunc('month', reviewed_at)::DATE AS month,
        count(*) AS review_count,
        count(*) FILTER (rating = 5) AS promoters,
        count(*) FILTER (rating IN (3, 4)) AS passives,
        review_count - promoters - passives AS detractors,
        100 * (promoters - detractors) / review_count AS nps
    FROM fct_reviews
    WHERE reviewed_at IS NOT NULL
    GROUP BY product_category, month
)
SELECT this.*, this.nps - earlier.nps AS nps_change
FROM scores this
LEFT JOIN scores earlier
    ON earlier.product_category IS NOT DISTINCT FROM this.product_category
    AND earlier.month + INTERVAL 1 MONTH = this.month
