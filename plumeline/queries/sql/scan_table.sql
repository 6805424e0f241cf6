SELECT ts, plant, type, tag, value, status FROM readings
