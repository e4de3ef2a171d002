"""Writers for tables, files, landing zones and relational databases."""
