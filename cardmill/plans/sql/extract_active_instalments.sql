SELECT id_conta, fl_status FROM instalment_plans WHERE fl_status = 'A'
