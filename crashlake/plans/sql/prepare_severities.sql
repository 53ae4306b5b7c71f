SELECT * FROM severities
