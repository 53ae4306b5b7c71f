SELECT * FROM enriched_incidents
