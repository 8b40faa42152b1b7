-- After every profile file has arrived: each distinct profile row once.
SELECT DISTINCT * FROM users
