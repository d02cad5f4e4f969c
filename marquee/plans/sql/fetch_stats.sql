WITH @pages@
SELECT * FROM fetch_stats
