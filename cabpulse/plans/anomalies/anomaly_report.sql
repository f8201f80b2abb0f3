SELECT day_start, concat_ws(chr(10) || '  ',
    format('ANOMALY DETECTED - {} TRAFFIC:', anomaly_type),
    format('Date: {}.0 ({})', day_start, day_of_week),
    format('Actual trips: {}', daily_trip_count),
    format('Expected trips: {} (±{})', round(expected)::BIGINT, round(stddev)::BIGINT),
    format('Deviation: {} standard deviations ({}% difference)',
        round(z_score::DECIMAL(30, 10), 2)::VARCHAR,
        round((100 * (daily_trip_count - expected) / expected)::DECIMAL(30, 10), 1)::VARCHAR),
    format('Based on {} {}s in history', history, day_of_week)
) AS report
FROM scored_days
WHERE anomaly_type IS NOT NULL
