-- Birth day and truncated age on 2022-10-26 (day 19291) of every profile row.
SELECT user_id,
       CAST(DATE '1970-01-01' + CAST(birth_date AS INTEGER) AS DATE) AS birth_day,
       CAST(trunc((19291 - birth_date) / 365.25) AS INTEGER) AS age_years
FROM users
