-- Declared date fields whose non-null text is not ISO-8601.
WITH f AS (
  SELECT id, 'txn_date' AS field, txn_date AS value FROM invoices
  UNION ALL SELECT id, 'due_date', due_date FROM invoices
  UNION ALL SELECT id, 'updated_at', updated_at FROM invoices
), p AS (SELECT id, field, value, regexp_extract(replace(regexp_replace(value, '^(\d{4})-(\d{2})-(\d{2})', '\1\2\3'), ':', ''),
                      '^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2})?(?:[.,](\d+))?)?(Z|[+-]\d{2}(?:\d{2})?)?$',
                      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'off']) AS x FROM f)
SELECT id, field, value FROM p
WHERE value IS NOT NULL AND TRY_CAST(x.y || '-' || x.mo || '-' || x.d || ' ' || coalesce(nullif(x.h, ''), '00') || ':'
                 || coalesce(nullif(x.mi, ''), '00') || ':' || coalesce(nullif(x.s, ''), '00') || '.'
                 || rpad(left(x.f, 6), 6, '0') AS TIMESTAMP) IS NULL
