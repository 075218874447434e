-- uses: historical_match_odds
WITH classes AS (
    SELECT label, count(*) FILTER (outcome = label) AS support,
           count(*) FILTER (pick = label) AS predicted,
           count(*) FILTER (pick = outcome) AS correct,
           correct / greatest(predicted, 1) AS p, correct / greatest(support, 1) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM (SELECT unnest(['draw', 'loss', 'win']) AS label)
    LEFT JOIN historical_match_odds ON label IN (outcome, pick) GROUP BY label),
report AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro_avg', sum(support), sum(predicted), sum(correct), avg(p), avg(r), avg(f1)
    FROM classes
    UNION ALL
    SELECT 'weighted_avg', sum(support), sum(predicted), sum(correct),
           sum(p * support) / greatest(sum(support), 1),
           sum(r * support) / greatest(sum(support), 1),
           sum(f1 * support) / greatest(sum(support), 1)
    FROM classes)
SELECT label,
       support::BIGINT AS support, predicted::BIGINT AS predicted, correct::BIGINT AS correct,
       p AS "precision", r AS recall, f1,
       (SELECT sum(correct) / greatest(sum(support), 1) FROM classes) AS accuracy
FROM report
