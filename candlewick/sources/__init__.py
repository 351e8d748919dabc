"""Sources and sinks: the market tables, landed exchange pages, topic records and the log store."""
