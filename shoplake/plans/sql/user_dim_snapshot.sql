WITH @CHANGES@
SELECT * FROM users
