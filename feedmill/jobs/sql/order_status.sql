{{final_order_states}}
