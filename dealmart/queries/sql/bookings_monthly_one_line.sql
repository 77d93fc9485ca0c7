SELECT * FROM bookings_monthly WHERE pipeline = 'Platform'
