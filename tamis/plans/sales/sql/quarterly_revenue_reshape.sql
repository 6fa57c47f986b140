SELECT region, unnest([1, 2, 3, 4]) AS quarter_no, unnest([q1, q2, q3, q4]) AS revenue
FROM quarterly_revenue_table
