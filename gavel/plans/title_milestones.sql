-- Latest New York payment, sent and received readings per auction over titles not deleted.
SELECT auction_id,
       MAX(timezone('America/New_York', seller_payment_date)) AS max_seller_payment_dt_est,
       MAX(timezone('America/New_York', title_sent_date)) AS max_title_sent_dt_est,
       MAX(timezone('America/New_York', title_received_date)) AS max_title_recd_dt_est
FROM title WHERE deleted = FALSE GROUP BY auction_id
