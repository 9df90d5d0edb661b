-- Order rows delivered more than once, with their number of copies.
SELECT *, count(*) AS copies FROM pedidos GROUP BY ALL HAVING count(*) >= 2
