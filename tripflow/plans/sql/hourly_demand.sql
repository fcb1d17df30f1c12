-- The model's input table.
SELECT * EXCLUDE (pickup_month, in_training) FROM $zone_hours WHERE in_training
