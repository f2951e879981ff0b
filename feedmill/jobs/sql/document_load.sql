{{repairs}}
