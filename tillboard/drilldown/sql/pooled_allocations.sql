SELECT * EXCLUDE (feed) FROM allocations
