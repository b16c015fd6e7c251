"""DataFrame -> DataFrame operators. Each is a plain function, so they chain
with ``DataFrame.transform`` and leave planning to Catalyst."""
