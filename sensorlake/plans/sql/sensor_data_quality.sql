WITH flags AS (
    SELECT partition_key, approximate_arrival_timestamp::DATE AS arrival_date,
           sensor_id IS NULL AS no_id, coalesce(sensor_id <> partition_key[1:50], false) AS other_id,
           temperature IS NULL OR humidity IS NULL OR air_quality_index IS NULL AS has_gap,
           coalesce(temperature NOT BETWEEN 15 AND 38 OR humidity NOT BETWEEN 30 AND 90
                    OR air_quality_index NOT BETWEEN 0 AND 200, false) AS outside
    FROM stored_telemetry
)
SELECT partition_key, arrival_date, count(*) AS reading_count,
       count(*) FILTER (no_id) AS missing_id, count(*) FILTER (other_id) AS wrong_id,
       count(*) FILTER (has_gap) AS incomplete, count(*) FILTER (outside) AS out_of_range,
       count(*) FILTER (NOT (no_id OR other_id OR has_gap OR outside)) / count(*) AS clean_share
FROM flags
GROUP BY ALL
