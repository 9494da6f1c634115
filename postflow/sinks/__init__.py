"""Writers: topic, landing files, keyed snapshot tables, batch-id tables and relational databases."""
