-- Every auction once per answer to question 78, with the answer as a 0/1 flag.
SELECT a.id AS auction_id, c.yes_no,
       CASE WHEN COALESCE(c.yes_no, FALSE) THEN 1 ELSE 0 END::BIGINT AS title_attached
FROM auctions a
LEFT JOIN (SELECT auction_id, yes_no FROM condition_report_answers WHERE question_id = 78) c ON c.auction_id = a.id
