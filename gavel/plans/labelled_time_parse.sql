-- Zone-labelled profile times read back as instants (earlier instant in the repeated hour).
SELECT distinct_id,
       strftime(epoch_ms(time), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS time_labelled,
       least(timezone('America/New_York', epoch_ms(time)),
             timezone('America/New_York', epoch_ms(time) - INTERVAL 1 HOUR) + INTERVAL 1 HOUR) AS time_instant
FROM people WHERE time IS NOT NULL
