-- uses: hex_noise_counts
SELECT c.q + dq AS q, c.r + dr AS r, sum(reports / 19) AS reports
FROM hex_noise_counts c, range(-2, 3) a(dq), range(-2, 3) b(dr)
WHERE abs(dq + dr) <= 2
GROUP BY ALL
