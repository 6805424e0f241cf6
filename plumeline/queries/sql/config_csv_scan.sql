WITH {config_rows}
SELECT * FROM config_rows
