WITH @pages@
SELECT * FROM reached
