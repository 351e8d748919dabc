"""Column expressions shared by the operators: intervals and buckets, stream ids, JSON
classification, log severities and timestamp text."""
