SELECT * EXCLUDE (bucket) FROM stock_rows WHERE bucket <> 'neither'
