"""Feed descriptions, readers and table sinks."""
