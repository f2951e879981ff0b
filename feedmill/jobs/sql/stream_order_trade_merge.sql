{{merged_ticks}}
