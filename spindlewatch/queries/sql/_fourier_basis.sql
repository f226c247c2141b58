SELECT CAST(k AS INTEGER) AS bin_index,
       k * 12000 / 2048 AS freq_hz,
       [cos(2 * pi() * (k * j % 2048) / 2048) FOR j IN range(2048)] AS cosines,
       [sin(2 * pi() * (k * j % 2048) / 2048) FOR j IN range(2048)] AS sines
FROM range(1025) AS bins(k)
