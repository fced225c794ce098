SELECT feed, order_no, order_confirmed_datetime::DATE AS utc_date,
       utc_date + (hour(order_confirmed_datetime) >= 15)::INT AS local_date
FROM headers
