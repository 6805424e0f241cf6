WITH {clean_readings}
SELECT *, {text_id} AS u_id FROM clean_readings
