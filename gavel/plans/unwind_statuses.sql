-- Status rows whose name ends with the lower-case text unwound.
SELECT id, auction_id, status_name, notes, time FROM auction_status WHERE status_name LIKE '%unwound'
