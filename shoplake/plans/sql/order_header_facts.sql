WITH @CHANGES@
SELECT * FROM headers_all
