WITH {config_rows}
SELECT type, tag, sub_type, threshold, file_name FROM config_rows WHERE valid
