-- Each distinct row of predictions once.
SELECT DISTINCT * FROM predictions
