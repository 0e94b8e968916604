-- The columns of the views that have rows. The job also lists those of an empty view, with zeros.
-- uses: staged_cells
SELECT relation AS view_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count
FROM staged_cells
GROUP BY ALL
