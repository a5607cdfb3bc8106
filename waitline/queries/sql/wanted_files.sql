-- The twelve months published by 15 May 2024.
SELECT m::DATE AS month, strftime(m, 'RTT_%Y_%m.csv') AS source_file
FROM generate_series(DATE '2023-04-01', DATE '2024-03-01', INTERVAL 1 MONTH) t(m)
