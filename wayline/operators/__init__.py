"""General-purpose DataFrame operators that Spark does not provide, independent of the transport domain."""
