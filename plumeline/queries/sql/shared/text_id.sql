plant || type || tag || '|' || regexp_replace((epoch_us(ts) * 0.000001)::VARCHAR, '(\.\d+?)0*$', '\1')
