-- The yearly total polar cargo.
SELECT * FROM shipping_stats WHERE cargo_type = 'total' AND route = 'polar'
