SELECT * EXCLUDE (feed) FROM window_reports
