{{log_partitions}}
