-- Lines ingested more than a day after a line that follows them in their shard.
WITH w AS (
    SELECT shard, epoch_us(ingested_at) AS t,
           min(epoch_us(ingested_at)) OVER (PARTITION BY shard ORDER BY byte_offset
                                            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
    FROM corpus_lines
),
x AS (SELECT shard, (t - later_min) / 3.6e9 AS lag_hours FROM w)
SELECT shard, count(*) AS lines, count(*) FILTER (WHERE lag_hours > 24) AS late,
       coalesce(max(lag_hours) FILTER (WHERE lag_hours > 24), 0.0) AS max_lag_hours
FROM x GROUP BY shard
