WITH scores AS MATERIALIZED (SELECT station, ts, period, round(score, 6) AS score FROM ({{template_scores}}))
SELECT * FROM scores s
WHERE score >= 0.7 AND NOT EXISTS (
    SELECT 1 FROM scores other
    WHERE other.station = s.station AND abs(epoch_us(other.ts) - epoch_us(s.ts)) <= 310000
      AND (-other.score, other.ts, other.period) < (-s.score, s.ts, s.period))
