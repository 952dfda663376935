-- Memo text with each non-ASCII run, then each line break, replaced by one space.
SELECT id, customer_memo,
       regexp_replace(regexp_replace(customer_memo, '[^\x00-\x7F]+', ' ', 'g'), '\r\n|\r|\n', ' ', 'g') AS memo_clean
FROM invoices
