[nullif(step, -9223372036854775808) FOR step IN @] AS @
