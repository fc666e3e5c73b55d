SELECT YEAR AS year, MONTH AS month, count(*) AS rows FROM flights GROUP BY YEAR, MONTH
