"""Reading raw roster tables and the period-partitioned store."""
