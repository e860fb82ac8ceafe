-- Profit of every sub-category.
SELECT category, sub_category, SUM(CAST(total_profit AS DECIMAL(38, 2))) AS profit
FROM year_cat_sub_cat_cust_aggregate
GROUP BY category, sub_category
