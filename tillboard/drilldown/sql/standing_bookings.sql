SELECT * FROM booking_header WHERE order_cancel_status IS NULL
