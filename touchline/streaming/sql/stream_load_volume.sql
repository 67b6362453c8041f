SELECT div_code, to_timestamp(floor(epoch_us(_loaded_at) / 86400e6) * 86400) AS window_start,
    count(*) AS row_count, count(*) - count(match_date) AS undated_rows,
    count(*) - count(*) FILTER (ft_result IN ('H', 'D', 'A')) AS bad_result_rows,
    max(match_date) AS latest_match_date
FROM landed_matches
GROUP BY ALL
