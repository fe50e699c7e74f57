-- uses: hex_noise_counts
SELECT c.q, c.r, ((abs(dq) + abs(dr) + abs(dq + dr)) // 2)::INTEGER AS ring,
       count(n.reports) AS noisy_cells, coalesce(sum(n.reports), 0)::BIGINT AS reports
FROM (FROM hex_noise_counts, range(-3, 4) a(dq), range(-3, 4) b(dr) WHERE abs(dq + dr) <= 3) c
LEFT JOIN hex_noise_counts n ON n.q = c.q + dq AND n.r = c.r + dr
GROUP BY ALL
