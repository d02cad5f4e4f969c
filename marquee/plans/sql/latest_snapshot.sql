WITH @latest@
SELECT * FROM latest
