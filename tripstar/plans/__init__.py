"""Jobs: the warehouse and its monthly load, and the reports built on the trip tables."""
