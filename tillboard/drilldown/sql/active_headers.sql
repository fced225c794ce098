SELECT * FROM headers SEMI JOIN active_statuses ON order_status = status
