-- Status-change notes naming a problem state.
SELECT title_id, text, substr(text, 20) AS noted_state
FROM title_note
WHERE text LIKE 'Status changed to:%'
  AND substr(text, 20) IN ('Returned to Seller', 'Problem', 'Buyer Problem', '48 Hour Notice',
                           'Returned to Seller Unwound')
