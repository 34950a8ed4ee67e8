SELECT * FROM (VALUES ('day', 1), ('week', 5), ('month', 25)) AS thresholds(grain, minimum)
