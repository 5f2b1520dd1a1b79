WITH RECURSIVE passes AS (
    SELECT sensor_id, count(*) AS window_count, list(avg_temperature) AS kept, 0 AS done
    FROM ({{sound_windows}})
    GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, window_count, inliers, done + 1
    FROM (SELECT *, [value FOR value IN kept IF abs(value - mean) <= reach] AS inliers
          FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach FROM passes))
    WHERE done < 10 AND len(inliers) < len(kept)
)
SELECT sensor_id, window_count, len(kept) AS kept_count, done AS rounds, list_avg(kept) AS baseline,
       CASE WHEN list_stddev_pop(kept) < 1e-6 THEN 0 ELSE list_stddev_pop(kept) END AS spread
FROM passes
QUALIFY done = max(done) OVER (PARTITION BY sensor_id)
