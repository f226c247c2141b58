-- A direct Fourier transform of the all-finite rows of an enclosing `segments`.
SELECT filename, window_index, bin_index, freq_hz,
       sqrt(list_dot_product(x, cosines) ** 2 + list_dot_product(x, sines) ** 2) AS magnitude
FROM (SELECT filename, window_index, [v FOR v IN segment IF isfinite(v)] AS x FROM segments),
     {_fourier_basis}
WHERE len(x) = 2048
