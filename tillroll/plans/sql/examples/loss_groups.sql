-- How many groups lost money in each year, and how much.
SELECT year, COUNT(*) AS groups, SUM(CAST(total_profit AS DECIMAL(38, 2))) AS profit
FROM year_cat_sub_cat_cust_aggregate
WHERE total_profit < 0
GROUP BY year
