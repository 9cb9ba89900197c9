"""Sales warehouse schemas, cleansing rules, star schema and load jobs."""
