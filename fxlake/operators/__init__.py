"""DataFrame -> DataFrame operators over trades, rates and reference lists."""
