"""Sources and sinks: landed feed tables, text lines, file and socket
streams, Kafka topics, text part files, SQL tables, republishing and
replay-safe counter tables."""
