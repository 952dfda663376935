-- Titles that are neither deleted nor unwound.
SELECT id, auction_id, title_state, deleted, unwound, seller_payment_date, title_sent_date, title_received_date
FROM title WHERE deleted = FALSE AND unwound = FALSE
