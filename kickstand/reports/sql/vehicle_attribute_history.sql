WITH seconds AS (
    SELECT * FROM $ordered_pings QUALIFY ping_no = max(ping_no) OVER (PARTITION BY sign, code, time)
),
filled AS (
    SELECT sign, code, time, city, country,
        last_value(nullif(model, '') IGNORE NULLS) OVER so_far AS model,
        last_value(nullif(provider, '') IGNORE NULLS) OVER so_far AS provider
    FROM seconds
    WINDOW so_far AS (PARTITION BY sign, code ORDER BY time)
),
changes AS (
    SELECT * FROM filled
    QUALIFY [city, country, model, provider]
        IS DISTINCT FROM lag([city, country, model, provider]) OVER (PARTITION BY sign, code ORDER BY time)
)
SELECT sign, code, row_number() OVER vehicle AS version_no, city, country, model, provider,
    time AS valid_from, lead(time) OVER vehicle AS valid_to
FROM changes
WINDOW vehicle AS (PARTITION BY sign, code ORDER BY time)
