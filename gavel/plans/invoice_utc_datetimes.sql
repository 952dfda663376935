-- ISO-8601 datetime text as a zoneless UTC datetime: the written offset is subtracted.
WITH p AS (SELECT id, updated_at, regexp_extract(replace(regexp_replace(updated_at, '^(\d{4})-(\d{2})-(\d{2})', '\1\2\3'), ':', ''),
                      '^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2})?(?:[.,](\d+))?)?(Z|[+-]\d{2}(?:\d{2})?)?$',
                      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'off']) AS x FROM invoices)
SELECT id, updated_at,
       TRY_CAST(x.y || '-' || x.mo || '-' || x.d || ' ' || coalesce(nullif(x.h, ''), '00') || ':'
                 || coalesce(nullif(x.mi, ''), '00') || ':' || coalesce(nullif(x.s, ''), '00') || '.'
                 || rpad(left(x.f, 6), 6, '0') AS TIMESTAMP) - to_seconds((CASE WHEN x.off IN ('', 'Z') THEN 0
             ELSE (CASE WHEN left(x.off, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(x.off, 2, 2) AS INT) * 3600
                     + coalesce(TRY_CAST(nullif(substr(x.off, 4, 2), '') AS INT), 0) * 60) END)) AS updated_utc
FROM p
