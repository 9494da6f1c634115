"""Readers: tables, the message topic, the landing zone and relational databases."""
