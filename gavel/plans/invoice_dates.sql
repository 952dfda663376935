-- ISO-8601 date text as the calendar date written at its start.
WITH p AS (SELECT id, txn_date, due_date, regexp_extract(replace(regexp_replace(txn_date, '^(\d{4})-(\d{2})-(\d{2})', '\1\2\3'), ':', ''),
                      '^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2})?(?:[.,](\d+))?)?(Z|[+-]\d{2}(?:\d{2})?)?$',
                      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'off']) AS tx, regexp_extract(replace(regexp_replace(due_date, '^(\d{4})-(\d{2})-(\d{2})', '\1\2\3'), ':', ''),
                      '^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2})?(?:[.,](\d+))?)?(Z|[+-]\d{2}(?:\d{2})?)?$',
                      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'off']) AS du FROM invoices)
SELECT id, txn_date AS txn_date_text, due_date AS due_date_text,
       CAST(TRY_CAST(tx.y || '-' || tx.mo || '-' || tx.d || ' ' || coalesce(nullif(tx.h, ''), '00') || ':'
                 || coalesce(nullif(tx.mi, ''), '00') || ':' || coalesce(nullif(tx.s, ''), '00') || '.'
                 || rpad(left(tx.f, 6), 6, '0') AS TIMESTAMP) AS DATE) AS txn_date,
       CAST(TRY_CAST(du.y || '-' || du.mo || '-' || du.d || ' ' || coalesce(nullif(du.h, ''), '00') || ':'
                 || coalesce(nullif(du.mi, ''), '00') || ':' || coalesce(nullif(du.s, ''), '00') || '.'
                 || rpad(left(du.f, 6), 6, '0') AS TIMESTAMP) AS DATE) AS due_date
FROM p
