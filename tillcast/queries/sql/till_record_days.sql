WITH cut AS (
    SELECT *, regexp_extract(lower(trim(sale_date, ' ')), '^(.*?)(?:[ t](\d\d?):(\d\d)(?::(\d\d))?( [ap]m)?)?$',
                             ['day', 'hour', 'minute', 'second', 'half']) AS part
    FROM till_records
),
spelled AS (
    SELECT *,
           CASE WHEN part.hour = '' THEN true
                WHEN part.minute >= '60' OR part.second >= '60' THEN false
                WHEN part.half = '' THEN try_cast(part.hour AS INT) <= 23
                ELSE try_cast(part.hour AS INT) BETWEEN 1 AND 12
           END AS has_valid_time,
           CASE WHEN regexp_matches(part.day, '^\d{4}') THEN part.day
                ELSE regexp_replace(regexp_replace(part.day, '(\D)([7-9]\d)$', '\119\2'), '(\D)(\d\d)$', '\120\2')
           END AS text
    FROM cut
),
readings AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
                WHEN regexp_full_match(text, '\d{4}\D\d\d?\D\d\d?')
                    THEN try_strptime(text, ['%Y-%m-%d', '%Y/%m/%d', '%Y.%m.%d'])
                WHEN regexp_full_match(text, '(\d\d?[ -][a-z]+[ -]|[a-z]+ \d\d?,? )\d{4}')
                    THEN try_strptime(replace(text, ',', ''),
                                      ['%d %B %Y', '%d %b %Y', '%d-%B-%Y', '%d-%b-%Y', '%B %d %Y', '%b %d %Y'])
           END AS certain,
           CASE WHEN regexp_full_match(text, '\d\d?\D\d\d?\D\d{4}') THEN text END AS either,
           try_strptime(either, ['%m-%d-%Y', '%m/%d/%Y', '%m.%d.%Y']) AS month_first,
           try_strptime(either, ['%d-%m-%Y', '%d/%m/%Y', '%d.%m.%Y']) AS day_first,
           has_valid_time AND year(coalesce(certain, month_first, day_first)) BETWEEN 1678 AND 2261 AS is_readable
    FROM spelled
),
days AS (
    SELECT *,
           till_id IS NOT NULL AND count(day_first) FILTER (is_readable) OVER (PARTITION BY till_id)
               > count(month_first) FILTER (is_readable) OVER (PARTITION BY till_id) AS is_day_first
    FROM readings
)
SELECT record_id, till_id,
       CASE WHEN is_readable
            THEN coalesce(certain, CASE WHEN is_day_first THEN day_first END, month_first, day_first)::DATE
       END AS sale_day,
       CASE WHEN is_readable
            THEN part.hour <> '' AND NOT (part.minute = '00' AND part.second IN ('', '00')
                                          AND part.hour || part.half IN ('0', '00', '12 am'))
       END AS has_time_of_day
FROM days
