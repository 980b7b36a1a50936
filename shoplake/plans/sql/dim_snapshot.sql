WITH @CHANGES@
SELECT dim_table, id, data, op, change_seq FROM dims WHERE op <> 'D'
