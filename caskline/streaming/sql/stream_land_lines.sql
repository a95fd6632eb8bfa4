-- Continuous landing ends equal to landing the whole table at once.
SELECT * FROM land_raw_lines
