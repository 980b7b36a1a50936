WITH @CHANGES@, @ORDER_STATES@
SELECT * FROM order_states
