SELECT * FROM stream_bookings_fiscal
