SELECT filename,
       CAST(start_sample // 512 AS INTEGER) AS window_index,
       start_sample,
       samples[start_sample + 1 : start_sample + 2048] AS segment
FROM (SELECT *, unnest(range(0, len(samples) - 2047, 512)) AS start_sample FROM recordings)
