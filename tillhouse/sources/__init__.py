"""Readers for relational tables, document collections, landing directories and Kafka topics."""
