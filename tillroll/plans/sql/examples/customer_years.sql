-- In how many years each customer ordered.
SELECT customer_name, COUNT(DISTINCT year) AS years
FROM year_cat_sub_cat_cust_aggregate
GROUP BY customer_name
