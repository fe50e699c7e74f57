-- uses: hex_tract_fill
SELECT c.q + dq AS q, c.r + dr AS r,
       sum(density * [1, 0.8, 0.4, 0.15, 0.05][(abs(dq) + abs(dr) + abs(dq + dr)) // 2 + 1] / 14.5) AS density
FROM hex_tract_fill c, range(-4, 5) a(dq), range(-4, 5) b(dr)
WHERE abs(dq + dr) <= 4
GROUP BY ALL
