WITH staff AS (
    SELECT sign, end_time, arg_max(cause, label_id) AS cause FROM gap_labels WHERE cause IS NOT NULL GROUP BY ALL
),
verdicts AS (SELECT sign, end_time, arg_min(type, dd) AS type FROM $classify_gaps GROUP BY ALL)
SELECT cause, coalesce(type, 'no_gap') AS rule_type, count(*) AS labels_num,
    count(*) / sum(count(*)) OVER (PARTITION BY cause) AS cause_share
FROM staff
LEFT JOIN verdicts USING (sign, end_time)
GROUP BY cause, type
