WITH @MESSAGES@
SELECT reason, COUNT(DISTINCT log_offset) AS messages FROM msg WHERE status = 'reject' GROUP BY reason
