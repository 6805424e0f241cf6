{log_rows}
