SELECT feed, order_no, order_confirmed_datetime,
       order_confirmed_datetime::DATE + TIME '16:59:59' AS window_closes,
       order_confirmed_datetime::DATE + TIME '17:00:00' AS window_opens,
       order_confirmed_datetime::DATE + TIME '18:00:00' AS runs_switch
FROM headers
