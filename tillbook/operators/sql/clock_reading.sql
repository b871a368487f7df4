-- The clock reading that the text `written` spells, null if it is no real date and time.
SELECT CASE WHEN part.day NOT LIKE '0000%' AND part.hour < '24' AND part.second < '60' THEN try_cast(
    format('{} {:0>2}:{:0>2}:{:0>2}.{:0<6}', part.day, part.hour, part.minute, part.second, part.fraction[1:6])
    AS TIMESTAMP
) END
FROM (
    SELECT regexp_extract(
        written,
        '^[\s\v\x85\pZ]*(\d{4}-\d\d-\d\d)'
            || '(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(?:\.(\d+))?)?)?(?:Z|[+-]\d\d:\d\d)?)?[\s\v\x85\pZ]*$',
        ['day', 'hour', 'minute', 'second', 'fraction']
    ) AS part
)
