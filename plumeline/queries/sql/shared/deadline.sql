(ts::DATE + INTERVAL '1 day 6 hours 30 minutes')
