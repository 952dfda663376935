-- Titles that are problems by state or by any of their notes.
WITH flagged AS (
  SELECT t.id AS title_id, t.auction_id, t.title_state,
         COALESCE(t.title_state IN ('problem', 'bp', 'rts', 'unwound', 'hr48', 'at_platform_unwound'), FALSE) AS by_state,
         EXISTS (SELECT 1 FROM title_note tn
                 WHERE tn.title_id = t.id AND tn.text LIKE 'Status changed to:%'
                   AND substr(tn.text, 20) IN ('Returned to Seller', 'Problem', 'Buyer Problem',
                                               '48 Hour Notice', 'Returned to Seller Unwound')) AS by_note
  FROM title t
)
SELECT * FROM flagged WHERE by_state OR by_note
