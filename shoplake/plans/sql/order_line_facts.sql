WITH @CHANGES@
SELECT * FROM lines_all
