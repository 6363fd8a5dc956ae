SELECT date_trunc('week', make_timestamp(epoch_us(collected_at)))::DATE AS week_start, education,
       count(*) AS row_count, sum(high)::BIGINT AS high_count, avg(high) AS high_rate
FROM @lenient_census WHERE education IS NOT NULL AND collected_at IS NOT NULL GROUP BY ALL
