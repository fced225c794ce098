SELECT * FROM booking_detail WHERE novelty_item_flag = 'N'
