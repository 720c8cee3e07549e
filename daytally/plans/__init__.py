"""Jobs that compose reads, operators and writes, given a warehouse and table names."""
