"""DataFrame -> DataFrame operators. Each accepts and returns lazy DataFrames (batch or, where
stated, streaming) and uses only built-in expressions, so Catalyst can push filters and prune
columns through them."""
