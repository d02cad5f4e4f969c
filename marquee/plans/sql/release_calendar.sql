WITH @latest_calendar@
SELECT * FROM calendar
