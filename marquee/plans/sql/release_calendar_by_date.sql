WITH @all_calendar@
SELECT * FROM calendar
